"""Cached token counts against the tokenizer itself, on small made-up rows."""

import os

import pytest
from tokenizers import Tokenizer

from geotally.llm import token_counts

SCHEMA = "doc_id long, text string, digest string, N_Tokens string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    odd = ["", None, " ", "a  b\r\n\tc", "a b c", "Ａb \x1c c\x0bd\x85e", "x<|endoftext|> y", "<|endof\ntext|>", " ́a \ńa", "İ İ", "one " * 700]
    return [*odd, *odd[:5], *["hot copy"] * 40]


def expected(path, texts):
    library = Tokenizer.from_file(path)
    return [len(library.encode(t or "", add_special_tokens=False)) for t in texts]


def test_counts_equal_the_library(spark, scratch_dir, path, texts):
    rows = [(None if i == 3 else i // 2, t, "x", "y") for i, t in enumerate(texts)]
    got = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), token_counts.TokenizerFile(path), scratch_dir)
    assert got.columns == ["doc_id", "n_tokens"] or got.columns == ["doc_id", "digest", "n_tokens"]
    want = [(r[0], "x", n) for r, n in zip(rows, expected(path, texts), strict=True)]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_known_contents_are_not_encoded_again(spark, scratch_dir, path, monkeypatch):
    tokenizer = token_counts.TokenizerFile(path)
    first = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    token_counts.count_tokens(first, tokenizer, scratch_dir).collect()
    second = spark.createDataFrame([(3, "a \n b"), (4, "d e f"), (5, "c")], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(second, tokenizer, scratch_dir).collect()}
    assert got == {3: 2, 4: 3, 5: 1}
    raw = spark.read.parquet(f"{scratch_dir}/{tokenizer.version}")
    assert raw.count() == raw.select("digest").distinct().count() == 3
    monkeypatch.setattr(token_counts, "BROADCAST_ROWS", 0)  # the way for very many new contents
    third = spark.createDataFrame([(6, "a b"), (7, "g h"), (8, "g  h")], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(third, tokenizer, scratch_dir).collect()}
    assert got == {6: 2, 7: 2, 8: 2}
    assert spark.read.parquet(f"{scratch_dir}/{tokenizer.version}").count() == 4


def test_long_texts_and_empty_tables(spark, scratch_dir, path, monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_WORDS", 3)
    tokenizer = token_counts.TokenizerFile(path)
    count = tokenizer.counter()
    text = "it's a longer text, with ΣΑΣ and<|endoftext|> many times over" * 3000
    assert count([text]) == expected(path, [text]) == count([text])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(empty, tokenizer, scratch_dir).collect() == []


def test_sentencepiece_models(path):
    import sentencepiece

    model = os.path.join(os.path.dirname(path), "piece_bpe_32k.model")
    texts = ["a  b", "", " x\n"]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert token_counts.TokenizerFile(model).counter()(texts) == [len(library.encode(t)) for t in texts]
