"""Kept token counts against encoding every text."""

from __future__ import annotations

import os

import pytest
import sentencepiece
import tokenizers

from monthwise.llm import token_counts
from monthwise.llm.token_counts import count_tokens

TEXTS = ["", None, "one", "one", "  two  words ", "two▁words", "two words", "é\0\t<s></s>", "word " * 20_000, "<|endoftext|>", "日本語 😀"]


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def counted(spark, texts, tokenizer, cache):
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "id long, text string, N_Tokens long, digest string")
    found = count_tokens(docs, tokenizer, cache)
    assert sorted(found.columns) == ["digest", "id", "n_bytes", "n_tokens", "text"]
    return [(r.n_bytes, r.n_tokens) for r in sorted(found.collect(), key=lambda r: r.id)]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_equal_encoding_each_text(spark, scratch, name):
    if name.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(model_file=file(name)).encode
    else:
        known = tokenizers.Tokenizer.from_file(file(name))
        encode = lambda text: known.encode(text, add_special_tokens=False)
    expected = [(len((t or "").encode()), len(encode(t or ""))) for t in TEXTS]
    assert counted(spark, TEXTS, file(name), scratch) == expected


def test_only_new_texts_are_encoded(spark, scratch, monkeypatch):
    tokenizer = file("piece_bpe_32k.model")
    first = counted(spark, TEXTS, tokenizer, scratch)
    monkeypatch.setattr(token_counts, "load_counter", lambda path: lambda texts: [[-1] * len(texts)])
    assert counted(spark, [*TEXTS, "new", "new"], tokenizer, scratch) == [*first, (3, -1), (3, -1)]
    stored = spark.read.parquet(f"{scratch}/{token_counts.tokenizer_version(tokenizer)}")
    assert stored.count() == stored.select("digest").distinct().count() == len({(t or "").replace("▁", " ") for t in TEXTS}) + 1


def test_tokenizers_share_a_cache_but_no_counts(spark, scratch):
    text = ["naïve words, 1234"]
    both = [counted(spark, text, file(name), scratch) for name in ("piece_bpe_32k.model", "byte_bpe_50k.json")]
    assert both == [counted(spark, text, file(name), f"{scratch}/{name}") for name in ("piece_bpe_32k.model", "byte_bpe_50k.json")]
    assert both[0] != both[1]


def test_empty_table(spark, scratch):
    assert counted(spark, [], file("piece_bpe_32k.model"), scratch) == []
