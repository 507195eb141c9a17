"""Token alignment against a plain version over whole texts, on made-up rows."""

import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from geotally.llm import token_alignment as ta


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def aligner(files):
    return ta.Aligner(*files)


def plain(aligner, text):
    """Token ids and ends of a whole text, groups and links by comparing all ranges."""
    if not text:
        return "", []
    whole = f" {text}".encode()
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)
    a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not b"".join(a_bytes) == whole == b"".join(b_bytes):
        return "", []
    ends = [list(accumulate(map(len, x))) for x in (a_bytes, b_bytes)]
    groups, at = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, es, strict=True) if at < e <= end) for ids, es in zip((a, b), ends, strict=True)))
        at = end
    links = [
        (x, y)
        for x, x_end, x_bytes in zip(a, ends[0], a_bytes, strict=True)
        for y, y_end, y_bytes in zip(b, ends[1], b_bytes, strict=True)
        if max(x_end - len(x_bytes), y_end - len(y_bytes)) < min(x_end, y_end)
    ]
    return ";".join(groups), links


def texts():
    rng = random.Random(3)
    odd = ["", None, " ", "  a  b ", "a", "\n", "a\nb \n c\n\nd e", "it's  'sa 's", "▁x y", "<|endoftext|> <s>", "naïve Ünïcödé 漢字かな 😀👩‍👧", "a\x00b \x1c c\xa0d \x85e", "x" * 300, "tail \n", " \nlead", "İé é 1234.5 ..."]
    return odd + ["".join(rng.choices(["the", " ", " ", "\n", "er", "Zü", "9", ".", "漢", "'s", "\t", "ing"], k=rng.randint(1, 80))) for _ in range(120)]


def test_alignment_equals_plain_version(spark, files, aligner, monkeypatch):
    rows = [(None if i % 7 == 0 else i // 2, t, "x") for i, t in enumerate([*texts(), *texts()[:5]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, GROUPS string").repartition(3)
    found = [plain(aligner, t) for _, t, _ in rows]
    counts = Counter(link for _, links in found for link in links)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    want = [(r[0], g, len(ls), sum(counts[x] == best[x[1]] for x in ls), sum(counts[x] for x in ls)) for r, (g, ls) in zip(rows, found, strict=True)]
    assert sum(bool(g) for _, g, *_ in want) > 100

    def run():
        got = ta.link_strengths(ta.align_tokens(docs, *files)).select("doc_id", "groups", "n_links", "n_best", "count_sum")
        return sorted(map(repr, map(tuple, got.collect())))

    assert run() == sorted(map(repr, want))
    monkeypatch.setattr(ta, "PAIRS_AT_ONCE", 150)  # several slices of the table of pairs
    assert run() == sorted(map(repr, want))


def test_ranges_and_their_fragments_compose(aligner):
    rng = random.Random(4)
    for text in filter(None, texts()):
        (whole,) = aligner.align([text])
        for size in (1, 3, 10, 50):
            ranges = list(aligner.ranges(text, size))
            assert ranges[0][0] == 0 and ranges[-1][1] == len(f" {text}".encode()) and all(a[1] == b[0] for a, b in zip(ranges, ranges[1:], strict=False))
            parts = [aligner.range_fragment(*r) for r in ranges]
            if whole is None:
                assert None in parts
                continue
            while len(parts) > 1:  # in any order
                i = rng.randrange(len(parts) - 1)
                parts[i : i + 2] = [ta.compose(*parts[i : i + 2])]
            assert parts[0].suffix == ta.NO_TOKENS
            got = ta.join_groups([ta.close(parts[0].prefix), parts[0].closed])
            assert got == whole


def test_long_texts_are_read_by_ranges(spark, files, monkeypatch):
    rng = random.Random(6)
    long = ["".join(rng.choices(["the ", "er", "Zü ", "9\n", "漢字", "ing "], k=4000)), "z" * 5000, "a ▁ " * 2000, "short"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(long * 2)], "doc_id long, text string")
    want = sorted(map(tuple, ta.align_tokens(docs, *files).collect()))
    monkeypatch.setattr(ta, "RANGE", 700)
    assert sorted(map(tuple, ta.align_tokens(docs, *files).collect())) == want
    assert [r[1] > 0 for r in want] == [True, True, False, True] * 2


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.link_strengths(ta.align_tokens(docs, *files)).collect() == []


def test_words_together_align_as_each_alone(files, monkeypatch):
    """Also when a tokenizer doesn't spell one of them, and when known ones are forgotten meanwhile."""
    aligner = ta.Aligner(*files)
    rng = random.Random(5)
    pieces = [rng.choice(" \n") + "".join(rng.choices("abcdeé▁ﬁ日.,'$0123", k=rng.randint(1, 12))) for _ in range(800)]
    alone = [tokens and ta.close(tokens) for tokens in aligner.tokens(pieces)]
    assert None in alone
    assert list(aligner.words(pieces)) == alone
    monkeypatch.setattr(ta, "MEMORY", 20_000)
    for at in range(0, 800, 10):
        known = pieces[:5] + pieces[at : at + 10]
        aligner.learn(set(known))
        assert [aligner.known[p] for p in known] == alone[:5] + alone[at : at + 10]
        assert len(aligner.known) + len(aligner.older) < 100


def test_texts_reach_python_in_small_batches(spark, files):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    ta.link_strengths(ta.align_tokens(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), *files)).collect()
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1000
