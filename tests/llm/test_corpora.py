"""Operators that compare or learn from many texts, against brute force on small rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from monthwise.llm import near_vectors, repeats, shingle_join, suffix_tree, toxicity
from monthwise.llm.components import connected


def _classes(n, linked):
    found = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                low, high = sorted((found[a], found[b]))
                found = [low if c == high else c for c in found]
    return found


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 12)] + [(20, i) for i in range(21, 30)] + [(40, 40)]
    found = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 13)}, **{i: 20 for i in range(20, 30)}}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 80)])
def test_shingle_join_equals_comparing_all_pairs(spark, width, percent):
    rng = random.Random(3)
    passage = " ".join(f"common{i}" for i in range(40))
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "one", "ONE", "one two"]
    for _ in range(6):
        base = rng.choices(words, k=rng.randint(20, 120))
        for _ in range(8):
            copy = [rng.choice(words) if rng.random() < 0.02 else w for w in base]
            texts.append(" ".join(copy[rng.randint(0, 2) :]))
    texts += [f"{passage} {' '.join(rng.choices(words, k=rng.choice((3, 9, 30))))}" for _ in range(30)]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    expected = _classes(len(texts), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: (r.n_shingles, r.component) for r in shingle_join.link_documents(docs, width, percent).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, expected, strict=True))}


def test_bitmaps_pass_linked_sets_and_few_that_nearly_link():
    rng, rule = np.random.default_rng(4), shingle_join.Rule(80)
    base = rng.integers(0, 1 << 63, 150).astype(np.uint64)
    for changed, linked in ((8, True), (10, False)):  # in each set; 134 of 166 shared, or 130 of 170
        sets = []
        for i in range(15):
            kept = np.delete(base, np.arange(changed) + changed * i)
            sets.append(np.append(kept, rng.integers(0, 1 << 63, changed).astype(np.uint64)))
        ids = pa.array(range(15), pa.int64())
        rows = {"id": ids, "n_shingles": pa.array([150] * 15, pa.int64()), "component": ids, "held": pa.array([*map(shingle_join.bitmap, sets)], pa.binary())}
        passed = sum(b.num_rows for b in shingle_join._possible(rule, True)(rows, None))
        assert passed == 105 if linked else passed < 30


def test_shingle_join_takes_few_jobs(spark):
    """Spark's driver keeps a record of each job and its plan, so that many small ones fill its memory."""
    words = [f"w{i}" for i in range(230)]
    docs = spark.createDataFrame([(i, " ".join(words[3 * i : 3 * i + 110])) for i in range(40)], "id long, text string")
    spark.sparkContext.setJobGroup("shingle-join", "")
    try:
        found = shingle_join.link_documents(docs, 3, 90).collect()
    finally:
        spark.sparkContext.setJobGroup("other", "")
    assert {r.component for r in found} == {0}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("shingle-join")) < 140


def test_a_repeated_id_does_not_link_texts_that_are_less_alike(spark):
    words = [f"w{i}" for i in range(112)]
    other = " ".join(words[:-6] + [f"x{i}" for i in range(6)])  # 104 of 116 shingles shared
    docs = spark.createDataFrame([(0, " ".join(words)), (5, other), (5, other)], "id long, text string")
    found = sorted((r.id, r.component) for r in shingle_join.link_documents(docs, 3, 90).collect())
    assert found == [(0, 0), (5, 5), (5, 5)]


def test_near_duplicates_with_null_and_repeated_ids_leave_one_row(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    docs = spark.createDataFrame([(None, a), (5, b), (5, b), (None, c), (7, c), (3, c + " end"), (None, None)], "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, left)) == Counter([(None, a), (5, b), (3, c + " end"), (None, None)])


def test_linked_sets_share_a_key_at_any_size_whatever_the_counts():
    rng = np.random.default_rng(9)
    counts = rng.integers(0, 50, 1 << shingle_join.COUNT_BITS)
    for percent in (80, 90, 95):
        rule = shingle_join.Rule(percent)
        for size in (1, 2, 3, 5, 9, 20, 100, 1000, 20_000):
            for _ in range(20 if size < 1000 else 2):
                one = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
                gone = int(size * (100 - percent) / (100 + percent))  # as many new ones come
                other = np.unique(np.concatenate([one[gone:], rng.integers(0, 1 << 63, gone).astype(np.uint64)]))
                assert rule.linked(len(np.intersect1d(one, other)), len(one) + len(other))
                assert len(np.intersect1d(rule.keys(one, counts), rule.keys(other, counts)))


def test_unlike_sets_that_share_single_shingles_share_hardly_a_key():
    rng = np.random.default_rng(6)
    counts = np.full(1 << shingle_join.COUNT_BITS, 250)  # as in a large corpus, where no entry stands out
    known = rng.integers(0, 1 << 63, 20_000).astype(np.uint64) * np.uint64(2)
    for percent in (80, 90):
        keys = [shingle_join.Rule(percent).keys(np.unique(rng.choice(known, 300, replace=False)), counts) for _ in range(100)]
        assert sum(len(np.intersect1d(a, b)) > 0 for i, a in enumerate(keys) for b in keys[:i]) < 50  # of 4950 pairs


def test_repeats_equal_a_search_of_all_strings(spark):
    rng = random.Random(4)
    shared = ["".join(rng.choices("abcdefg ", k=180)) for _ in range(3)]
    texts = ["".join([rng.choice([*shared, "".join(rng.choices("xyz é", k=90))]) for _ in range(3)]) for _ in range(25)]
    texts += ["a" * 500, "ab" * 200, "", None, texts[0]]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone[a : a + 100] = True
            seen.add(data[a : a + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected[i] = (len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert {r.id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()} == expected


def test_portions_of_a_shard_know_the_earlier_ones():
    text = bytes(range(1, 140))
    shard = repeats.Shard()
    whole = len(text) - repeats.LENGTH + 1

    def found(texts):
        return sorted(zip(*(x.tolist() for x in shard.repeated(np.full(len(texts), 5), texts)), strict=True))

    assert found([text]) == []
    assert found([text]) == [(0, 0, whole)]
    # Equal rows between others: all but the first repeat as a whole.
    other = bytes(range(250, 100, -1))
    assert found([other, text, other, other + text]) == [(1, 0, whole), (2, 0, 51), (3, 0, 51), (3, 150, 150 + whole)]


def test_near_vectors_link_within_labels(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(8):
        base = rng.standard_normal(32)
        rows += [(base + rng.standard_normal(32) * 0.15).tolist() for _ in range(6)]
    rows += [rows[0], [0.0] * 32, None, [float("nan")] * 32]
    labels = [i % 2 for i in range(len(rows))]
    labels[3] = None
    fit = [r is not None and np.isfinite(r).all() and any(r) and label is not None for r, label in zip(rows, labels, strict=True)]

    def linked(a, b):
        if not (fit[a] and fit[b]) or labels[a] != labels[b]:
            return False
        x, y = np.array(rows[a]), np.array(rows[b])
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    table = spark.createDataFrame([(i, r, label) for i, (r, label) in enumerate(zip(rows, labels, strict=True))], "id long, embedding array<double>, label int")
    found = {r.id: (r.n_links, r.component) for r in near_vectors.link_vectors(table).collect()}
    links = [sum(linked(a, b) for b in range(len(rows)) if a != b) for a in range(len(rows))]
    assert sum(n for n, _ in found.values()) >= 0.9 * sum(links)
    assert all(found[i][0] <= n for i, n in enumerate(links))
    assert [found[i][1] for i in range(len(rows))] == _classes(len(rows), linked)


def _suffix_tree(texts, learned):
    """Scores of all texts by a suffix tree that is held in dictionaries."""
    words = [[None, *(t or "").lower().split(), None] for t in texts]  # None: the end, which also opens a text
    after = {}
    for w in (w for w, known in zip(words, learned, strict=True) if known):
        for i in range(1, len(w)):
            for length in range(min(i, suffix_tree.DEPTH) + 1):
                after.setdefault(tuple(w[i - length : i]), Counter())[w[i]] += 1
    plain = after.get((), Counter())

    def chance(context, word):
        if not context:
            return (plain[word] + 0.5) / (plain.total() + 0.5 * (len(plain) + 1))
        next_ = after.get(context, Counter())
        weight = max(1, next_.total() ** suffix_tree.VARIETY)
        return (next_[word] + weight * chance(context[1:], word)) / (next_.total() + weight)

    def gain(context):
        return sum(n * math.log(chance(context, w) / chance(context[1:], w)) - suffix_tree.SIGNIFICANT for w, n in after[context].items())

    kept = {c for c in after if not c or (after[c].total() > 1 and gain(c) > 0)}

    def score(w):
        states = (next(c for n in range(min(i, suffix_tree.DEPTH), -1, -1) if (c := tuple(w[i - n : i])) in kept or not c) for i in range(1, len(w)))
        return sum(math.log10(chance(c, w[i])) for i, c in enumerate(states, 1))

    return [(len(w) - 1, sum(plain[x] > 0 for x in w[1:]), sum(math.log10(chance((), x)) for x in w[1:]), score(w)) for w in words], len(kept)


@pytest.mark.parametrize("block", [200, 1_000_000])
def test_language_model_equals_a_tree_in_dictionaries(spark, block):
    rng = random.Random(6)
    texts = [None, "", " \n", "One", "one"]
    for _ in range(60):
        text = [rng.choice("abcdefgh")]
        while rng.random() < 0.95:  # a letter mostly brings the next one
            text.append(chr(97 + (ord(text[-1]) - 96) % 8) if rng.random() < 0.7 else rng.choice("abcdefghxyz\u0416"))
        texts.append(" ".join(text))
    texts += texts[5:9]
    learned = [None if i == 7 else i % 4 != 1 for i in range(len(texts))]
    expected, kept = _suffix_tree(texts, learned)
    assert kept > 10
    ids = [None, 3, 3, *range(3, len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, learned, strict=True)), "id long, text string, train boolean")
    found = suffix_tree.score_texts(docs, block).collect()
    rows = sorted((r.id is None, r.id or 0, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in found)
    assert rows == sorted((i is None, i or 0, n, k, round(b, 6), round(s, 6)) for i, (n, k, b, s) in zip(ids, expected, strict=True))
    unseen = [i for i, known in enumerate(learned) if not known]
    assert sum(expected[i][3] for i in unseen) > sum(expected[i][2] for i in unseen)


@pytest.mark.parametrize("most", [50, 3000, 1 << 63])
def test_distinct_keys_of_sequences(most):
    keys = np.random.default_rng(2).integers(0, most, 2000).astype(np.uint64)
    for found, expected in zip(suffix_tree.distinct(keys), np.unique(keys, return_inverse=True), strict=True):
        assert np.array_equal(found, expected)


def test_word_sequences_are_sent_in_few_bytes():
    rnd = random.Random(5)
    found = suffix_tree.Sequences([" ".join(str(rnd.randrange(3000)) for _ in range(50_000))])
    middle, outer = suffix_tree._packed_keys(found.keys)
    assert (suffix_tree._unpacked_keys(middle, outer) == found.keys).all()
    assert len(middle) + len(outer) < 5.7 * len(found.keys)


def test_counts_of_word_sequences_are_sent_in_few_bytes():
    rng = np.random.default_rng(4)
    sums = np.where(rng.random(20_000) < 0.9, 1, rng.integers(1, 200, 20_000))
    sums[::5000] = 3_000_000  # a few frequent words
    packed = suffix_tree._packed(sums)
    assert (suffix_tree._unpacked([packed, packed]) == np.tile(sums, 2)).all()
    assert len(packed) < 0.28 * len(sums)
    keys = np.sort(rng.integers(0, 1 << 63, 20_000).astype(np.uint64) & ~suffix_tree.UNUSED)
    letters = suffix_tree._letters(3, keys, rng.integers(-9000, 9000, len(keys)), 1)
    signs = suffix_tree._answers(letters, signs=True)["sums"][0].as_py()
    assert (suffix_tree._unpacked([signs]) == (suffix_tree._unpacked(letters["said"].to_pylist()) > 0)).all()
    assert len(signs) < 0.25 * len(keys)


def test_language_model_without_texts_or_learned_rows(spark):
    schema = "id long, text string, train boolean"
    assert suffix_tree.score_texts(spark.createDataFrame([], schema)).collect() == []
    row = suffix_tree.score_texts(spark.createDataFrame([(1, "a b", False)], schema)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, row.base_score)


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(7)
    words = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(400):
        text = rng.choices(words, k=rng.randint(5, 60))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = "grumblefrog" + rng.choice(["", "s", "!"])  # a made-up insult
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    data = spark.createDataFrame(rows, "id long, text string, toxic int")
    texts = data.select("id", "text", F.lit("clash").alias("toxic"))
    model = toxicity.fit(texts, data.filter("id < 300"))
    assert np.mean([(s >= 0.7) == t for s, (_, _, t) in zip(model.score([r[1] for r in rows[300:]]), rows[300:], strict=True)]) > 0.95
    assert all(0 <= s < 0.7 for s in model.score([None, "", "word1"]))
    assert toxicity.fit(texts, data.filter("toxic = 0")) is None


def test_network_gradient_matches_differences():
    rng = np.random.default_rng(8)
    network = toxicity.Network()
    network.w = {k: v.astype(np.float64) for k, v in network.w.items()}
    x, y = rng.standard_normal((6, toxicity.INPUTS, 5)), np.array([0.0, 1, 1, 0, 1])

    def loss():
        logit = network.forward(x)[0]
        return np.mean(np.logaddexp(0, logit) - y * logit)

    for name, gradient in network.gradient(x, y).items():
        at = tuple(rng.integers(0, n) for n in network.w[name].shape)
        network.w[name][at] += 1e-3
        up = loss()
        network.w[name][at] -= 2e-3
        assert abs((up - loss()) / 2e-3 - gradient[at]) < 1e-3
        network.w[name][at] += 1e-3


def test_stages_keep_columns_and_rows_whatever_they_are_called(spark):
    names = ["doc_id", "text", "toxicity", "row", "found", "_row"]
    docs = spark.createDataFrame([(1, "one text", "a", "b", "c", "d"), (None, None, "e", "f", "g", "h")], ", ".join(f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names))
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    expected = Counter(map(tuple, docs.collect()))
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == names
        assert Counter(map(tuple, kept.collect())) == expected


def test_pipeline_drops_what_each_stage_is_for(spark, scratch):
    prose = [" ".join(f"{w}{i}" for i in range(40)) for w in ("tree", "river", "stone", "cloud")]
    item = " ".join(f"question{i}" for i in range(30))
    rows = [(1, prose[0]), (2, prose[0] + " end"), (3, f"{prose[1]} {item}"), (4, f"{prose[2]} ann@example.com"), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(left) == [1, 4, 5]
    assert left[5].n_tokens == 0 and left[1].lang == "en"
    assert left[4].n_chars == len(f"{prose[2]} [EMAIL]")
