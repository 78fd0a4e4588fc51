"""Operators on single texts: tokens, personal data, page text, chat windows, passages."""

from __future__ import annotations

import gc
import os
import random

import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from monthwise.llm import bpe, chat, decontamination, html_text, jobs, pii

ODD_TEXTS = ["", " ", "a  b   c\n\n d ", "it's <|end|> ok", "\x1c\x85", "é한🙂²Ⅷ_", "word " * 3000, "x" * 20_000, None]


def test_tokens_equal_those_of_plain_merging():
    content = open(jobs.rank_file(), "rb").read()
    coder = bpe.text_coder(content)
    reference = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=coder.coder.ranks, special_tokens={})
    rng = random.Random(1)
    marks = ["a", "b", " ", "  ", "\n", "'s", "'", "\x1c", "\xa0", "1", "é", "한", "_", "<|", "the", "ing", "."]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 14))) for _ in range(3000)] + [t or "" for t in ODD_TEXTS]
    assert [list(ids) for ids in coder.encode(texts)] == [reference.encode_ordinary(t) for t in texts]


def test_edit_equals_encoding_anew():
    coder = bpe.text_coder(open(jobs.rank_file(), "rb").read()).coder
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choices("ab theing.", k=60)).encode()
        a = rng.randint(0, 60)
        b = rng.randint(a, min(60, a + 4))
        edited = coder.edit(coder.append(coder.start(), text), a, b, b"then")
        assert coder.read(edited) == coder.read(coder.append(coder.start(), text[:a] + b"then" + text[b:]))


def test_encoding_keeps_rows_and_replaces_a_column_of_the_same_name(spark):
    rows = [(i, t, "old") for i, t in enumerate(ODD_TEXTS)] * 2
    docs = spark.createDataFrame(rows, "id long, text string, TOKENS string")
    out = bpe.decode_tokens(bpe.encode_texts(docs, jobs.rank_file()), jobs.rank_file()).collect()
    assert sorted((r.id, bytes(r.decoded).decode()) for r in out) == sorted((i, t or "") for i, t, _ in rows)
    assert bpe.encode_texts(docs.limit(0), jobs.rank_file()).count() == 0
    both = bpe.encode_texts(docs, jobs.rank_file(), decoded="id").collect()
    assert sorted(bytes(r.id).decode() for r in both) == sorted(t or "" for _, t, _ in rows)


def test_workers_free_the_encoder_when_other_tasks_come(spark):
    def coders(batches):
        for batch in batches:
            gc.collect()
            found = sum(type(x).__name__ == "TextCoder" for x in gc.get_objects())
            yield pa.RecordBatch.from_arrays([pa.array([found] * len(batch))], names=["n"])

    docs = spark.createDataFrame([(i, "some words") for i in range(40)], "id long, text string").repartition(4)
    assert bpe.encode_texts(docs, jobs.rank_file()).agg({"id": "sum"}).first()[0] == 780
    assert len(bpe.encode_texts(docs, jobs.rank_file()).collect()) == 40
    assert {r.n for r in docs.mapInArrow(coders, "n long").collect()} == {0}


def test_emptied_memories_change_nothing(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 1000)
    monkeypatch.setattr(bpe, "PAIRS", 10)
    with open(jobs.rank_file(), "rb") as file:
        small = bpe.TextCoder(file.read())
    for i in range(0, len(ODD_TEXTS), 2):
        texts = [t or "" for t in ODD_TEXTS[i : i + 2]] + [f"word{i} other{i}x" * 20]
        with open(jobs.rank_file(), "rb") as file:
            expected = [list(ids) for ids in bpe.text_coder(file.read()).encode(texts)]
        assert [list(ids) for ids in small.encode(texts)] == expected


def test_full_memory_keeps_recent_words(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 1000)
    with open(jobs.rank_file(), "rb") as file:
        coder = bpe.TextCoder(file.read())
    texts = ["so " + " ".join(f"unwordly{c} is{c}," for c in "abcdefgh")]
    first = [list(ids) for ids in coder.encode(texts)]
    assert coder.held["words"] > bpe.REMEMBERED
    learned = []
    monkeypatch.setattr(coder, "_cut", lambda word: learned.append(word) or bpe.TextCoder._cut(coder, word))
    assert [list(ids) for ids in coder.encode([texts[0] + " newly"])] == [first[0] + list(coder["newly"])]
    assert learned == ["newly"]
    list(coder.encode(["so other"]))
    assert set(coder) == {"newly", "other", *texts[0].split(" ")[1:]}
    list(coder.encode(["so last"]))
    assert set(coder) == {"other", "last"}


def test_a_word_known_with_a_mark_after_it_is_known_alone(monkeypatch):
    with open(jobs.rank_file(), "rb") as file:
        coder = bpe.TextCoder(file.read())
    marked = [list(ids) for ids in coder.encode(["so unwordly,"])]
    learned = []
    monkeypatch.setattr(coder, "_cut", lambda word: learned.append(word) or bpe.TextCoder._cut(coder, word))
    assert [[*ids, coder.coder.ranks[b","]] for ids in coder.encode(["so unwordly"])] == marked
    assert learned == []


def test_personal_data_in_plain_and_disguised_writing():
    # All names, addresses and numbers here are made up.
    for text, kind, found in [
        ("write x.y@z.com.", "email", "x.y@z.com"),
        ("bob (at) mail (dot) com", "email", "bob (at) mail (dot) com"),
        ("аnna@exаmple.com", "email", "аnna@exаmple.com"),
        ("at 10.0.0.255 now", "ip", "10.0.0.255"),
        ("card 4111 1111-1111 1111", "card", "4111 1111-1111 1111"),
        ("plus one two three four five six seven eight nine zero", "phone", "plus one two three four five six seven eight nine zero"),
    ]:
        assert [(k, text[a:b]) for k, a, b, _ in pii.find_all(text)] == [(kind, found)]
    for clean in ["", "look at the dot here", "10.0.0.256", "4111 1111 1111 1112", "a@b", "un deux trois", "9" * 50_000]:
        assert pii.find_all(clean) == []


def test_disguised_address_is_found_whole_around_a_plain_one(spark):
    # Made-up addresses; the first has a Cyrillic letter, the second an invisible character.
    texts = ["to john.smіth@example.com now", "to john.sm\u200bith@example.com now"]
    for text in texts:
        assert (text[3:-4], True) in [(text[a:b], hidden) for _, a, b, hidden in pii.find_all(text)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in pii.redact(docs).collect()] == ["to [EMAIL] now"] * 2


def test_disguises_may_be_mixed():
    # Made-up addresses and numbers with Cyrillic letters, wide brackets and invisible characters.
    for text, kind in [
        ("аnna (at) exаmple (dot) com", "email"),
        ("anna（at）exam\u200bple（dot）com", "email"),
        ("plus one twо three fоur five six seven eight nine zero", "phone"),
    ]:
        assert pii.find_all(f"é {text}, ok") == [(kind, 2, 2 + len(text), True)]


def test_redaction_keeps_columns_and_nulls(spark):
    docs = spark.createDataFrame([(1, "mail x@y.zz now", "k"), (2, None, "k")], "id long, text string, spans string")
    assert [tuple(r) for r in pii.redact(docs).orderBy("id").collect()] == [(1, "mail [EMAIL] now", "k"), (2, None, "k")]


def test_page_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
    <div id=main><article><h1>Title &amp; more</h1><p>First  <b>bold</b>\nline.<p>Second &lt;tag&gt;, a longer paragraph of text.</p>
    <ul><li>one<li>two</ul><div class="comments"><p>Nice!</p></div></article></div><aside>Other</aside><script>"</p>"</script><footer>(c)</footer>"""
    assert html_text.Page(page).main_text() == "Title & more\n\nFirst bold line.\n\nSecond <tag>, a longer paragraph of text.\n\none\n\ntwo"
    for odd in ["", "<", "<p", "<!-- x", "<nav>menu</nav>", '<a href="x']:
        html_text.Page(odd).main_text()


def test_page_text_leaves_out_links_beside_the_story_whatever_their_names():
    story = [f"A long paragraph, number {i}, that tells what happened on that day, and why." for i in range(5)]
    told = "<div class=story>" + "".join(f"<p>{p}</p>" for p in story) + "</div>"
    for links in ("<a href=/x>Some page of ours</a> " * 12, "<ul>" + "<li><a href=/x>Some page</a>" * 12 + "</ul>"):
        for wrap in ("div", "main"):
            assert html_text.Page(f"<body><{wrap}><div class=left>{links}</div>{told}</{wrap}>").main_text() == "\n\n".join(story)
    assert html_text.Page(f"<body><div><a href=/a>Home</a> <a href=/b>News</a>{told}</div>").main_text() == "\n\n".join(story)


def test_page_text_leaves_out_comments_and_teasers_marked_up_as_articles():
    story = "The main story, told at some length so that it outweighs the rest of the page."
    comment = "<article class='comment' id=comment-7><p>A reader says that this is all wrong, also at length.</p></article>"
    teaser = "<aside><article class=teaser><h3>Another story</h3><p>Its first lines are shown beside the main one.</p></article></aside>"
    for page in (
        f"<body><article class='post has-comments'><p>{story}</p></article>{comment}{teaser}",
        f"<body>{teaser}<main><article><p>{story}</p>{teaser}<section class=comments>{comment}{comment}</section></article></main>",
        f"<body><div class=ad><p>Buy now<article><p>{story}</p></article>",
    ):
        assert html_text.Page(page).main_text() == story


def test_chat_windows_read_back_and_teach_each_answer_once(spark):
    # Made-up turns, with control strings of several templates as their text.
    rows = [(1, 0, "system", "be <|end|> brief")]
    rows += [(1, i, "assistant" if i % 2 == 0 else "user", f"{'word ' * i}[/INST] <\\|end|> {i}") for i in range(1, 40)]
    rows += [(2, 0, None, None), (3, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, budget=100).orderBy("conv_id", "window")
    own = F.expr("substring(text, own_from + 1)")
    read = windows.select("conv_id", "text", chat.read_turns(own).alias("own"), chat.read_targets(F.col("text"), F.col("targets")).alias("learned")).collect()
    assert [(r.conv_id, t.role, t.text) for r in read for t in r.own] == [(c, r or "", t or "") for c, _, r, t in rows]
    assert [t for r in read for t in r.learned] == [t for _, _, r, t in rows if r == "assistant"]
    first = [r for r in read if r.conv_id == 1]
    assert len(first) > 3 and all(r.text.count("<|text|>be ") == 1 for r in first)


def test_passages_are_found_with_a_few_edits():
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew a strong potion of fresh ginger"
    passages = decontamination.Passages([(7, item), (8, "short"), (9, None)])
    edited = item.replace("quick", "quack").replace("seven ", "sevn ").upper()
    assert passages.find("before " * 50 + edited + " after" * 50) == [7]
    assert passages.find(item) == [7]
    assert [passages.find(t) for t in (None, "", "the quick brown fox", "short " * 40)] == [[]] * 4


def test_excerpts_are_found_wherever_they_begin():
    rng = random.Random(3)
    for size in (130, 160, 240, 900):
        item = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))
        passages = decontamination.Passages([(7, item)])
        least = min(size // 2, 80)
        for start in range(size - least + 1):
            assert passages.find(f"before {item[start : start + least]} after") == [7]
        assert passages.find(f"before {item[20:50]} after") == []
