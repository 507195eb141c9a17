"""Word and line operators: edge cases, laws and whole-corpus checks."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from geotally.operators import words
from geotally.plans import queries as q
from geotally.sources.lines import select_prefixes

LINES = [
    "The the the,",
    "",
    " \t",
    "\x01",
    "a\x0bb c\xa0d\x0ce",
    "\x01a b\x01",
    "  lead  and  trail  ",
    "tab\tsep\nnl\rcr",
    "　ideographic　space",
]


def _lines_df(spark, lines):
    return spark.createDataFrame([(f"corpus/x/{i % 2}.txt", i + 1, v) for i, v in enumerate(lines)], "source_file string, line_no bigint, value string")


def test_word_tokens_follow_the_tokenizer(spark):
    got = Counter(r.word for r in words.explode_words(_lines_df(spark, LINES)).collect())
    want = Counter(w for line in LINES for w in brute.words(line))
    assert got == want
    assert got["a\x0bb"] == 1 and got["c\xa0d"] == 1 and got["the,"] == 1


def test_positions_are_one_based_and_dense(spark):
    rows = words.explode_words(_lines_df(spark, LINES), pos="pos").collect()
    by_line = {}
    for r in rows:
        by_line.setdefault(r.line_no, []).append((r.pos, r.word))
    for line_no, items in by_line.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [w for _, w in items] == brute.words(LINES[line_no - 1])


def test_line_stats_and_totals(spark):
    df = _lines_df(spark, LINES)
    stats = words.line_stats(df).collect()[0]
    assert (stats.lines, stats.empty_lines) == (len(LINES), sum(brute.jtrim(v) == "" for v in LINES))
    tot = words.corpus_totals(df).collect()[0]
    toks = [w for v in LINES for w in brute.words(v)]
    assert (tot.lines, tot.empty_lines, tot.tokens, tot.distinct_words) == (len(LINES), stats.empty_lines, len(toks), len(set(toks)))


def test_totals_of_all_blank_and_empty_input(spark):
    blank = words.corpus_totals(_lines_df(spark, ["", " ", "\t"])).collect()[0]
    assert (blank.lines, blank.empty_lines, blank.tokens, blank.distinct_words) == (3, 3, 0, 0)
    none = words.corpus_totals(_lines_df(spark, []).limit(0)).collect()[0]
    assert (none.lines, none.empty_lines, none.tokens, none.distinct_words) == (0, 0, 0, 0)


def test_nonblank_lines_are_trimmed(spark):
    rows = words.nonblank_lines(_lines_df(spark, LINES)).collect()
    assert [r.line for r in sorted(rows, key=lambda r: r.line_no)] == [brute.jtrim(v) for v in LINES if brute.jtrim(v)]


def test_text_to_lines_splits_lf_cr_crlf(spark):
    df = spark.createDataFrame([(1, "a\r\nb\rc\nd"), (2, ""), (3, None), (4, "x\n")], "doc_id int, text string")
    got = sorted((r.doc_id, r.value) for r in words.text_to_lines(df).collect())
    assert got == [(1, "a"), (1, "b"), (1, "c"), (1, "d"), (2, ""), (4, ""), (4, "x")]


def test_selected_prefixes_count_each_listing(spark):
    df = spark.createDataFrame(
        [("corpus/news/1.txt", 1, "a b"), ("corpus/letters/1.txt", 1, "a"), ("corpus/essays/1.txt", 1, "z")],
        "source_file string, line_no bigint, value string",
    )
    sel = select_prefixes(df, ["corpus/news/", "corpus/letters/", "corpus/news/"])
    got = {r.word: r.cnt for r in words.word_count(sel).collect()}
    assert got == {"a": 3, "b": 2}


def test_genre_is_second_path_component(spark):
    df = spark.createDataFrame([("corpus/news/1.txt",), ("flat.txt",), ("a/b",), ("a/b/c/d",)], "source_file string")
    got = [r[0] for r in df.select(words.genre_of("source_file")).collect()]
    assert got == ["news", None, None, "b"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus_queries_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(path, "corpus_lines.parquet")).to_pylist()
    want = Counter(w for r in rows for w in brute.words(r["value"]))
    got = {r.word: r.cnt for r in q.word_count_job(spark, path).collect()}
    assert got == dict(want)
    by_file = Counter((r["source_file"], w) for r in rows for w in brute.words(r["value"]))
    assert {(r.source_file, r.word): r.cnt for r in q.word_count_by_file(spark, path).collect()} == dict(by_file)
    files = {}
    for (f, w) in by_file:
        files[w] = files.get(w, 0) + 1
    assert {r.word: (r.files, r.cnt) for r in q.word_file_frequency(spark, path).collect()} == {w: (files[w], want[w]) for w in want}
    top = [(r.word, r.cnt) for r in q.top_words(spark, path).orderBy("rank").collect()]
    assert top == sorted(want.items(), key=lambda x: (-x[1], x[0].encode("utf-8")))[:100]


def test_document_lines(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    docs = pq.read_table(os.path.join(path, "documents.parquet")).to_pylist()
    import re

    lines = [ln for d in docs if d["text"] is not None for ln in re.split(r"\r\n|\r|\n", d["text"])]
    stats = q.document_line_stats(spark, path).collect()[0]
    assert (stats.lines, stats.empty_lines) == (len(lines), sum(brute.jtrim(v) == "" for v in lines))
    tokens = sum(len(brute.words(v)) for v in lines)
    got = q.document_word_count(spark, path)
    assert got.agg({"cnt": "sum"}).collect()[0][0] == tokens


def test_line_length_stats(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    rows = pq.read_table(os.path.join(path, "corpus_lines.parquet")).to_pylist()
    per = {}
    for r in rows:
        parts = r["source_file"].split("/")
        genre = parts[1] if len(parts) >= 3 else None
        t = brute.jtrim(r["value"])
        per.setdefault(genre, []).append((len(t), len(brute.words(r["value"]))))
    got = {r.genre: r for r in q.corpus_line_length_stats(spark, path).collect()}
    assert got.keys() == per.keys()
    for g, vals in per.items():
        r = got[g]
        chars = sorted(v[0] for v in vals)
        nwords = sorted(v[1] for v in vals)
        assert r.lines == len(vals) and r.chars_max == chars[-1] and r.words_max == nwords[-1]
        for got_v, data, p in ((r.chars_p50, chars, 0.5), (r.chars_p90, chars, 0.9), (r.words_p50, nwords, 0.5), (r.words_p90, nwords, 0.9)):
            # The approximate value's rank lies within the summary's error of the target rank.
            lo = sum(1 for x in data if x < got_v) / len(data)
            hi = sum(1 for x in data if x <= got_v) / len(data)
            assert lo - 0.01 <= p <= hi + 0.01
