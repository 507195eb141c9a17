"""Corpus operators against brute force, round trips and planted cases on small made-up rows."""

import base64
import gzip
import itertools
import os
import random
import time
import tracemalloc
import urllib.parse
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotally.llm import bpe, decontamination, fixity, frames, line_frequency, near_duplicates, nearest, secret_scan, sharding, suffix_dedup, toxicity

DOCS = "doc_id long, text string, source string, keys string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, edits, shared passages, short, blank, null and repeated rows; ``keys`` is a clashing extra column."""
    base, shared = words(1, 80).split(), words(2, 30)
    out = [(i, " ".join([*base[:i], f"edit{i}", *base[i + 1 :]]), "a", "x") for i in range(12)]
    out += [(20 + i, f"{words(30 + i, 40)} {shared}\n{words(60 + i, 20)}", "b", None) for i in range(6)]
    out += [(40, " ".join(base), None, "x"), (41, " ".join(base).upper(), "a", "x"), (42, "", "a", "x"), (43, None, "a", "x"), (44, "a b", "a", "x"), (45, "A  b", "b", "x")]
    return [*out, (20, out[12][1], "b", None), (None, shared, "b", "x"), (46, " \n\t", "a", "x"), (47, words(9, 3000), "a", "x")]


def sets_of(text):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def test_near_duplicates_equal_brute_force(spark, rows):
    sets = [sets_of(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    ids = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], len(s), ids[g] if s else r[0]) for r, s, g in zip(rows, sets, group, strict=True)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_near_duplicates_among_long_texts(spark):
    """Similar sets whose sketches differ in length link; sets of the same size with other words do not."""
    text = words(3, 4300).split()
    rows = [(7, " ".join(text)), (3, " ".join(text[:4000])), (5, words(4, 4300)), (9, " ".join([*text[:2000], *words(5, 2300).split()]))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {7: 3, 3: 3, 5: 5, 9: 9}


def test_a_shared_passage_is_looked_at_once(spark, monkeypatch):
    """Two sets that share a passage meet at one of its shingles, not at each."""
    looked_at = {}

    def counting(df, name, stored=near_duplicates.stored):
        table = stored(df, name)
        looked_at[name] = table.count()
        return table

    monkeypatch.setattr(near_duplicates, "stored", counting)
    ends = words(100, 60), words(101, 60)
    docs = [(2 * i + k, f"{words(110 + i, 30)} {ends[k]}") for i in range(10) for k in range(2)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == 20
    assert 0 < looked_at["mixed_postings"] <= 40


def test_small_sets_are_told_apart_by_their_sketches(spark, monkeypatch):
    """Copies just short of the bound share rare shingles, but don't pass for similar where groups meet."""
    kept = {}
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name, stored=near_duplicates.stored: kept.setdefault((name, len(kept)), stored(df, name)))
    docs = []
    for i in range(40):
        text = words(200 + i, 150).split()
        edited = [f"new{i}x{at}" if at % 28 == 14 else w for at, w in enumerate(text)]  # 5 words, 25 of 146 shingles
        docs += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(edited))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == 80
    (met,) = [t for (name, _), t in kept.items() if name == "mixed_postings"]
    x, y = met.alias("x"), met.alias("y")
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node")))
    assert pairs.select("x.node", "y.node").distinct().count() == 40
    assert pairs.where(near_duplicates._sketches_allow("x", "y", 75)).select("x.node", "y.node").distinct().count() <= 4


def test_long_words_with_equal_running_sums_stay_apart(spark):
    """The Thue-Morse word and its complement agree in every polynomial hash modulo 2**64."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    rows = [(1, word), (2, word.translate({97: "b", 98: "a"})), (3, word.upper())]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 1}


def test_near_duplicates_without_ids(spark):
    """Rows without an id link by their own texts, and only with similar ones."""
    texts = [words(100 + i, 30) for i in range(40)]
    rows = [(None, t) for t in texts for _ in range(5)] + [(i, f"{t} more") for i, t in enumerate(texts[:10])]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.component_id for r in got if r.doc_id is None and r.component_id is not None) == [i for i in range(10) for _ in range(5)]
    assert all(r.component_id == r.doc_id for r in got if r.doc_id is not None)


def test_repeated_strings_equal_brute_force(spark, rows):
    texts = [((1 << 63) - 1 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    first = {}
    for owner, t in texts:
        for i in range(len(t) - 49):
            first[t[i : i + 50]] = min(owner, first.get(t[i : i + 50], owner))
    want = []
    for row, (owner, t) in zip(rows, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 49):
            if first[t[i : i + 50]] < owner:
                gone[i : i + 50] = True
        want.append((row[0], len(t), int(gone.sum()), bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    got = suffix_dedup.drop_repeated_strings(spark.createDataFrame(rows, DOCS)).select("doc_id", "n_bytes", "n_removed", "kept").collect()
    assert sorted(repr((a, b, c, bytes(d))) for a, b, c, d in got) == sorted(map(repr, want))


def test_strings_at_a_common_anchor_are_spread(spark, monkeypatch):
    """A line that stands after many different ones: few of its contexts meet in one group, and the result stays exact."""
    monkeypatch.setattr(suffix_dedup, "CONTEXTS_TOGETHER", 20)
    monkeypatch.setattr(suffix_dedup, "LOOKED_AT", 1)
    groups, split = [], suffix_dedup.split_common

    def watched(sent, length):
        parts = split(sent, length)
        groups.extend(n for f in (sent, parts) for (n,) in f.groupBy("key").count().agg({"count": "max"}).collect())
        return parts

    monkeypatch.setattr(suffix_dedup, "split_common", watched)
    line = "the line that all of these texts have"
    rows = [(i, f"{words(100 + i // 2, 30)} {line} {words(500 + i // 3, 30)}", "a", "x") for i in range(120)]
    test_repeated_strings_equal_brute_force(spark, rows)
    assert groups[1] < groups[0] / 2


def test_strings_are_sorted_before_their_documents_are_joined(spark, rows, monkeypatch):
    """Each step has its own job, so the shuffle files of both are never there together."""
    plans = {}

    def noting(df, name, stored=suffix_dedup.stored):
        plans[name] = df._jdf.queryExecution().toString()
        return stored(df, name)

    monkeypatch.setattr(suffix_dedup, "stored", noting)
    suffix_dedup.drop_repeated_strings(spark.createDataFrame(rows, DOCS))
    assert "FlatMapGroupsInArrow" not in plans["repeated_spans"]


def test_toxicity_finds_unseen_misspellings():
    common, rng = words(0, 150).split(), random.Random(2)

    def clean():
        return " ".join(rng.choices(common, k=40))

    texts = [clean() + (" you horrible scoundrel" if i % 3 == 0 else "") for i in range(300)]
    model = toxicity.train(texts, [int(i % 3 == 0) for i in range(300)])
    new = [clean() + (" horrrible scoundrell" if i % 2 else "") for i in range(40)]
    scores = model.scores([*new, "", None], {})
    ahead = scores[1:40:2][:, None] > scores[0:40:2]
    assert ahead.mean() > 0.95
    assert scores[40] == scores[41] and 0 < scores[40] < 1


def test_toxicity_training_holds_one_text_at_a_time():
    long_texts = (f"{'word' * 250}{i} " * 1000 for i in range(100))  # 100 MB, made as they are read
    tracemalloc.start()
    try:
        model = toxicity.train(long_texts, [i % 2 for i in range(100)], steps=1, min_texts=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.weights.any() and peak < 60e6


def test_scoring_frees_what_a_worker_kept_for_another_step(spark, monkeypatch):
    class Encoder:
        pass

    kept = weakref.ref(frames.kept_by_worker("encoder", Encoder))
    assert kept() is frames.kept_by_worker("encoder", Encoder)
    monkeypatch.setattr(toxicity, "with_columns", lambda docs, inputs, fields, run: run)
    score = toxicity.score_texts(spark.range(1), toxicity.ToxicityModel(np.zeros(toxicity.BUCKETS), 0.0))
    assert list(score(iter([]))) == []
    assert kept() is None


def test_secrets_in_nested_layers():
    """All credentials here are made up for the test."""
    inner = base64.b64encode(gzip.compress(b"my password = hunter2222")).decode()
    nested = urllib.parse.quote(base64.b64encode(f"see {inner} there".encode()).decode())
    text = f"é token: abcdef12 {nested} end"
    openly, found = secret_scan.find_secrets(text)
    assert [text[a:b] for a, _, b in openly] == ["token: abcdef12"]
    assert nested in {text[a:b] for a, _, b in found} | {text[a:b] + "%3D" for a, _, b in found} | {text[a : b + n] for a, _, b in found for n in range(7)}
    assert secret_scan.find_secrets("") == ([], [])


def test_equal_encoded_secrets_are_all_reported():
    """The credential is made up for the test."""
    run = base64.b64encode(b"my password = hunter2222").decode()
    text = f"first {run} then {run} and %41 {run}"
    assert [text[a:b] for a, _, b in secret_scan.find_secrets(text)[1]] == [run] * 3


@pytest.mark.parametrize("char", ["\u00a0", "\u3000", "\u00ad", "\u200d", "\ufeff", "\x00"])
def test_encoded_texts_may_hold_unprintable_characters(char):
    """The credential is made up for the test."""
    run = base64.b64encode(f"{char}my password = hunter2222".encode()).decode().rstrip("=")
    assert secret_scan.find_secrets(run)[1] == [(0, 0, len(run))]


def test_compressed_texts_are_read_to_their_end():
    """The credentials are made up for the test."""
    secret = b"my password = hunter2222"
    long = "é, word ".encode() * (2 << 20)
    deep = secret
    for _ in range(1500):
        deep = gzip.compress(deep, 0)
    for data in (gzip.compress(long + secret), gzip.compress(b"x, " + long) + gzip.compress(secret), gzip.compress(b"first, ") + gzip.compress(secret), deep, b"x^2, " + secret):
        run = base64.b64encode(data).decode()
        assert secret_scan.find_secrets(run)[1] == [(0, 0, len(run))]


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_wrapped_base64_is_decoded_together(line_break):
    """The credentials are made up for the test."""
    secret = b"x" * 46 + b"password = hunter2222 and what follows it"
    noise = random.Random(4).randbytes(300).hex().encode()
    for data in (secret, gzip.compress(noise.replace(b"a", b", ") + b" " + secret)):
        run = base64.encodebytes(data).decode().strip().replace("\n", line_break)
        for before, after in (("", ""), ("Certificate-of-the-page" + line_break, ""), ("see: ", " and so on")):
            text = before + run + after
            assert (len(before), 0, len(before) + len(run)) in secret_scan.find_secrets(text)[1]


def test_encoded_secrets_in_paths_and_beside_images():
    """Made-up secrets in a URL path, and after an embedded image of 5 MB with line breaks around it."""
    run = base64.b64encode(b"my password = hunter2222").decode()
    for before, after in (("login/", ""), ("https://example.org/a-b/", "/end"), ("x_", "-y")):
        found = secret_scan.find_secrets(before + run + after)[1]
        assert (len(before), 0, len(before) + len(run)) in found
    image = base64.b64encode(random.Random(1).randbytes(3_750_000)).decode()
    started = time.monotonic()
    found = secret_scan.find_secrets(f"text\n{image}\n\n{run}")[1]
    assert [s for s in found if s[0] > len(image)] == [(len(image) + 7, 0, len(image) + 7 + len(run))]
    assert time.monotonic() - started < 60


def test_secrets_across_pieces(monkeypatch):
    """The credentials are made up for the test."""
    monkeypatch.setattr(secret_scan, "PIECE", 5000)
    for n in range(4960, 5010, 3):
        run = base64.b64encode(gzip.compress(b"word " * (n // 5) + b"-" * (n % 5) + b" password%3D hunter2222 and more " + b"word " * 2000)).decode()
        assert secret_scan.find_secrets(run)[1] == [(0, 0, len(run))]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_bpe_equals_the_tokenizer_library(spark, rows):
    from tokenizers import Tokenizer

    spec = bpe.read_tokenizer()
    library = Tokenizer.from_str(spec)
    odd = ["It's <|endoftext|> a<|startoftext|>b ΑΣ İs a\x1cb x\x85y é don't 'Re 12a３ ﬁ", "日本語 \U0001f600\U0001f600 \x00 a​b"]
    docs = spark.createDataFrame([*rows, *((100 + i, t, "a", "x") for i, t in enumerate(odd))], DOCS)
    for row in bpe.decode_texts(bpe.encode_texts(docs, spec), spec).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_bpe_equals_the_tokenizer_library_on_every_code_point():
    from tokenizers import Tokenizer

    spec = bpe.read_tokenizer()
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}1b {c}" for c in points[i : i + 512]) for i in range(0, len(points), 512)]
    library = Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, bpe.WordBpe(spec).encode(texts), library, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, f"from U+{ord(text[1]):04X}"


def test_benchmark_passages_with_replaced_words(spark):
    passage = words(5, 30).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(passage)]
    docs = [(1, f"{words(6, 50)} {' '.join(passage)} {words(7, 9)}"), (2, f"{words(8, 5)} {' '.join(changed)}"), (3, words(9, 200)), (4, None), (5, "")]
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}
    assert {r.equal_words for r in found if r.doc_id == 1} == {13}


@pytest.mark.parametrize(("length", "replaced"), [(11, 2), (12, 3), (13, 3), (15, 4)])
def test_benchmark_passages_with_words_replaced_anywhere(spark, length, replaced):
    passage = words(5, length).split()
    span = min(length, 13)
    docs, expected = [], {}
    for i, gone in enumerate(itertools.combinations(range(length), replaced)):
        docs.append((i, " ".join("other" if k in gone else w for k, w in enumerate(passage))))
        equal = max(span - sum(a <= k < a + span for k in gone) for a in range(length - span + 1))
        if equal >= 0.75 * span:
            expected[i] = equal
    items = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {r.doc_id: r.equal_words for r in found} == expected


def test_short_benchmark_items_match_whole(spark):
    """Items of 6 to 10 words are found where every word agrees, shorter ones never."""
    items = [(n, " ".join(words(40 + n, n).split())) for n in range(1, 11)]
    docs = [(n, f"{words(90, 20)} {text.upper()} {words(91, 8)}") for n, text in items]
    docs += [(100 + n, f"{words(90, 20)} {text.rsplit(' ', 1)[0]} other") for n, text in items if n > 1] + [(10, None)]
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.equal_words, r.start_word) for r in found.collect()) == [(n, n, n, 20) for n in range(6, 11)]


def test_site_boilerplate_equals_brute_force(spark):
    """Sites of 1 to 120 pages, one without a name; lines differ in how many pages hold them."""
    rng, docs = random.Random(8), []
    for site, pages in (("a", 120), ("b", 40), ("c", 5), ("d", 4), ("e", 3), ("f", 2), ("g", 1), (None, 30)):
        for _ in range(pages):
            lines = [f"line {k}" for k in range(12) if rng.random() < 1.5 ** -k] + ["", " ", f"own {len(docs)}"]
            rng.shuffle(lines)
            docs.append((len(docs), "\n".join(lines + lines[:1]), site, "x"))
    docs += [docs[0], (None, None, "a", "x"), (9000, "", "b", "x")]
    dropped = {}
    for site in {r[2] for r in docs}:
        texts = [set((r[1] or "").split("\n")) for r in docs if r[2] == site]
        for line in set().union(*texts):
            n = sum(line in t for t in texts)
            if line.strip(" ") and n > 0.05 * len(texts) and (n >= 5 or n == len(texts) >= 3):
                dropped.setdefault(site, set()).add(line)
    want = []
    for r in docs:
        lines = None if r[1] is None else r[1].split("\n")
        kept = None if lines is None else [x for x in lines if x not in dropped.get(r[2], ())]
        want.append((r[0], None if kept is None else "\n".join(kept), r[2], r[3], 0 if kept is None else len(lines) - len(kept)))
    got = line_frequency.drop_site_boilerplate(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {"d", "e"} <= dropped.keys() and not {"f", "g"} & dropped.keys()


def test_site_boilerplate(spark):
    docs = [(i, f"page {i}\nmenu\n\n", "a", "x") for i in range(20)] + [(30, "menu\nonly here", "b", "x"), (31, None, None, "x")]
    got = {r.doc_id: r for r in line_frequency.drop_site_boilerplate(spark.createDataFrame(docs, DOCS)).collect()}
    assert got[3].text == "page 3\n\n" and got[3].dropped_lines == 1
    assert got[30].text == "menu\nonly here" and got[31].text is None and got[31].dropped_lines == 0


def test_shards_are_even_sorted_and_gapless(spark):
    rng = random.Random(3)
    docs = [(i, 7 if i % 3 else rng.randrange(1 << 40), rng.randint(1, 100), "x") for i in range(3000)]  # a third group holds most rows
    placed = sharding.shard_by_bytes(spark.createDataFrame(docs, "doc_id long, major long, size long, shard string"), "size", "major", "doc_id", shards=4).collect()
    sums = [sum(r["size"] for r in placed if r.shard == k) for k in range(4)]
    assert max(sums) - min(sums) <= 200 and len(placed) == 3000
    for k in range(4):
        assert sorted(r.slot for r in placed if r.shard == k) == list(range(sum(r.shard == k for r in placed)))
    order = [(r.major, r.doc_id) for r in sorted(placed, key=lambda r: (r.shard, r.slot))]
    assert order == sorted(order)


def test_fixity_finds_exactly_the_damage(spark):
    """The damage is made up for the test."""
    pages = spark.createDataFrame([(i, f"http://x/{i}", words(i, 300)) for i in range(400)], "page_id long, url string, html string")
    records = fixity.warc_records(pages, per_archive=150)
    hurt = records.where("page_id != 17").withColumn("record", F.when(F.col("page_id") == 230, F.encode(F.lit("gone"), "UTF-8")).otherwise(F.col("record")))
    assert {(r.page_id, r.finding) for r in fixity.audit_replicas(records, hurt).collect()} == {(17, "missing"), (230, "changed")}
    assert fixity.audit_replicas(records, records).isEmpty()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16))
    vectors[3] = vectors[100]
    odd = [(5001, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (None, [1.0] * 16)]
    found = nearest.nearest_vectors(spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        hits += len(set(np.argsort(-scores)[:5].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 150 and hits >= 135
    assert next(r.vec_id for r in found if r.query_id == 100 and r["rank"] == 1) == 3


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert suffix_dedup.drop_repeated_strings(empty).count() == 0
    assert line_frequency.drop_site_boilerplate(empty).count() == 0
    assert sharding.shard_by_bytes(empty.withColumn("size", F.lit(1)), "size", "doc_id", "doc_id").count() == 0
    assert secret_scan.scan_secrets(empty).count() == 0
