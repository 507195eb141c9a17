"""Join documents whose sets of word shingles have a high Jaccard similarity.

Prefix filtering: with shingles in one global order, rare ones first, two sets
that are similar enough share shingles among the first of both. The prefixes
are adaptive. A document whose rare shingles are still common elsewhere takes
a longer prefix and in turn asks for more shared shingles before a pair is
verified; the estimated number of candidates decides how many.

Large groups of near copies are not compared pair by pair. First every set is
verified against one that stands for most of its shared shingles. Only pairs
that are not already in one group by then are looked at further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.components import connected_components
from geotally.llm.frames import free_worker, long_rows, stored
from geotally.llm.hashing import mix, shingle_sets
from geotally.llm.shared_keys import shared_keys

#: Counters of the frequency sketch; a fixed 2 MB whatever the corpus.
COUNTERS = 1 << 18
#: Work of verifying a candidate, in rows of the candidate join.
VERIFY_COST = 20
#: Work of sending one more shingle of a prefix, in the same unit.
SEND_COST = 1
#: Shingles that two sets share at once, as passages are copied whole. A candidate has
#: about so many rows in the join, so asking for fewer shared shingles saves no candidates.
TOGETHER = 20
#: Bits that tell which texts may be asked for; a fixed 1 MB.
MARKED_BITS = 1 << 23
#: Least bits of the sketch that rules candidates out before their texts are fetched.
#: A larger set has as many as it has shingles, rounded up to a power of two.
SKETCH_BITS = 2048
#: Least words of 64 bits of the sketches that are compared wherever sets of different groups meet.
SMALL_SKETCH = 16
SIGNATURE = "doc_id long, picked long, n int, node long, need int, b0 long, b1 long, b2 long, b3 long, sketch array<long>, keys binary"


def _set_hash(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).astype(np.int64)[0])


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur, counted together by a hash; above what is usual for a counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            pending = []
            for shingles in shingle_sets(batch.column(0), size):
                pending.append(shingles)
                if len(pending) == 1000:
                    counts += np.bincount((np.concatenate(pending) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                    pending = []
            if pending:
                counts += np.bincount((np.concatenate(pending) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], ["at", "n"])

    rows = texts.mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()  # COUNTERS rows at most
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[rows["at"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return np.maximum(counts - int(np.median(counts)), 0)


def adaptive_prefix(shingles: np.ndarray, frequencies: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set and how many shared shingles it asks for.

    Any similar pair shares at least the smaller of both demands.
    """
    often = frequencies[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
    order = np.lexsort((shingles, often))
    overlap = -(-percent * len(shingles) // 100)  # what a similar set shares at least
    rows = np.cumsum(often[order])
    first = len(shingles) - overlap
    needs = np.arange(1, overlap + 1)
    need = int(needs[np.argmin(rows[first:] * (1 + VERIFY_COST / np.maximum(needs, TOGETHER)) + SEND_COST * needs)])
    return shingles[order[: first + need]], need


def _signatures(docs: DataFrame, size: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column(2), size):
                keys, need = adaptive_prefix(shingles, shared.value, percent) if len(shingles) else (shingles, 0)
                bits = max(SKETCH_BITS, 1 << len(shingles).bit_length())
                odd = (np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)
                short = np.bitwise_xor.reduce(odd.reshape(-1, 256))  # the parities of fewer, larger classes
                rows.append((len(shingles), _set_hash(shingles), need, *np.packbits(short).view(np.int64).tolist(), np.packbits(odd).view(np.int64), keys.tobytes()))
            types = [pa.int32(), pa.int64(), pa.int32(), *[pa.int64()] * 4, pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 9, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["doc_id", "picked", "n", "node", "need", "b0", "b1", "b2", "b3", "sketch", "keys"])

    return docs.mapInArrow(sign, SIGNATURE)


def _asked_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(picked, text)`` of the documents ``picked`` in ``nodes``, and of few others."""
    bit = F.pmod("picked", F.lit(MARKED_BITS))
    marks = nodes.select(F.floor(bit / 32).cast("int").alias("at"), F.expr(f"shiftleft(1L, int(pmod(picked, {MARKED_BITS}) % 32))").alias("bit"))
    marks = marks.groupBy("at").agg(F.expr("bit_or(bit)").alias("bits")).toPandas()  # MARKED_BITS / 32 rows at most
    words = np.zeros(MARKED_BITS // 32, dtype=np.uint32)
    words[marks["at"].to_numpy(dtype=np.int64)] = marks["bits"].to_numpy(dtype=np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy(zero_copy_only=False) % MARKED_BITS
            yield batch.filter(pa.array(shared.value[at // 32] >> (at % 32).astype(np.uint32) & 1 == 1))

    texts = stored(docs.select("picked", "text", F.isnull("doc_id").alias("_no_id")).mapInArrow(pick, "picked long, text string, _no_id boolean"), "candidate_texts")
    # Copies without an id have the same number; one of them is enough.
    return texts.where("not _no_id").drop("_no_id").union(texts.where("_no_id").drop("_no_id").distinct())


def _similar(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (a + b - overlap)


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """False for pairs whose sizes, or parities of hashed shingles, rule similarity out."""
    sizes = F.col(f"{x}.n"), F.col(f"{y}.n")
    differing = sum((F.bit_count(F.col(f"{x}.b{k}").bitwiseXOR(F.col(f"{y}.b{k}"))) for k in range(4)), F.lit(0))
    most = F.floor((sizes[0] + sizes[1] - differing) / 2)
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & _similar(most, *sizes, percent)


def _folded(sketch: Column, words: Column) -> Column:
    """A sketch of fewer ``words``, whose bits are the parities of larger classes."""
    none = F.array_repeat(F.lit(0).cast("bigint"), words)
    return F.aggregate(F.sequence(F.lit(1), F.size(sketch), words), none, lambda t, at: F.zip_with(t, F.slice(sketch, at, words), lambda x, y: x.bitwiseXOR(y)))


def _differing(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ: no more than the shingles that only one set has.

    A longer sketch is first folded to the length of the shorter one.
    """
    words = F.least(F.size(a), F.size(b))
    return F.aggregate(F.zip_with(_folded(a, words), _folded(b, words), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)


def _sketches_allow(x: str, y: str, percent: int) -> Column:
    """False for pairs whose sizes or sketches rule similarity out."""
    sizes = F.col(f"{x}.n"), F.col(f"{y}.n")
    most = F.floor((sizes[0] + sizes[1] - _differing(F.col(f"{x}.sketch"), F.col(f"{y}.sketch"))) / 2)
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & _similar(most, *sizes, percent)


def _verified(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes that are similar enough, by their whole texts."""
    for side in "ab":
        own = F.struct("picked", "n", "sketch").alias(f"_own_{side}")
        pairs = pairs.join(nodes.select(F.col("node").alias(side), own), side)
    most = F.floor((F.col("_own_a.n") + F.col("_own_b.n") - _differing(F.col("_own_a.sketch"), F.col("_own_b.sketch"))) / 2)
    pairs = pairs.where(_similar(most, F.col("_own_a.n"), F.col("_own_b.n"), percent))
    pairs = stored(pairs.select("a", "b", F.col("_own_a.picked").alias("_a"), F.col("_own_b.picked").alias("_b")), "candidates")
    texts = _asked_texts(docs, pairs.select(F.explode(F.array("_a", "_b")).alias("picked")))
    both = pairs.join(texts.select(F.col("picked").alias("_a"), F.col("text").alias("_ta")), "_a")
    both = both.join(texts.select(F.col("picked").alias("_b"), F.col("text").alias("_tb")), "_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            nodes = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for (a, b), x, y in zip(nodes, shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size), strict=True):
                overlap = len(np.intersect1d(x, y, assume_unique=True))
                similar = overlap > 0 and 100 * overlap >= percent * (len(x) + len(y) - overlap)
                # Rows that repeat an id may bring another text along.
                near.append(similar and _set_hash(x) == a and _set_hash(y) == b)
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return both.select("a", "b", "_ta", "_tb").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: one row for every row of ``docs``.

    Two documents link when the Jaccard similarity of their sets of ``size``
    word shingles is at least ``percent`` / 100. A component is all that links
    reach; its id is its smallest document id. Texts with fewer words are one
    shingle; null, empty and blank texts have none and link with nothing. Rows
    that repeat an id are compared each by its own text. Rows without an id are
    compared too; a group of only such rows has no component id.
    """
    docs = long_rows(docs).select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    # The text that stands for a set is found by this number.
    docs = docs.select("doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("picked"), "text")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signed = stored(_signatures(docs, size, percent, shingle_frequencies(docs.select("text"), size)), "signatures")
    own = ("n", "need", "b0", "b1", "b2", "b3", "sketch")
    nodes = signed.where("n > 0").groupBy("node").agg(F.min("picked").alias("picked"), *[F.first(c).alias(c) for c in own])
    nodes = stored(nodes, "shingle_sets")
    held = shared_keys(signed.where("n > 0").select(F.col("node").alias("owner"), "keys"), buckets)
    postings = held.select(F.col("owner").alias("node"), "key").join(nodes.drop("picked", "sketch"), "node")
    # The rows of a set lie together after the join, so its share of shared shingles is told here.
    shared = F.count(F.lit(1)).over(Window.partitionBy("node"))
    postings = stored(postings.withColumn("_alone", -shared / F.col("n")), "postings")

    # One candidate for each set: the one that stands for most of its shared shingles.
    # A list's head is the set that shares the largest part of its shingles: the least edited of near copies.
    heads = postings.groupBy("key").agg(F.min(F.struct("_alone", "node", "n", "b0", "b1", "b2", "b3")).alias("y"))
    heads = heads.select(F.col("key").alias("_key"), "y.*")
    stars = postings.alias("x").join(heads.alias("y"), (F.col("x.key") == F.col("y._key")) & (F.col("x.node") != F.col("y.node")) & _may_be_similar("x", "y", percent))
    stars = stars.groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(F.count(F.lit(1)).alias("_n"))
    stars = stars.groupBy("a").agg(F.max_by("b", F.struct("_n", "b")).alias("b"))
    links = stored(_verified(docs, stars, nodes, size, percent), "star_links")
    groups = connected_components(links)

    # What is left: pairs of different groups. In each list only sets outside its main group look for partners.
    labelled = postings.select("node", "key", "need").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    members = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"_m{k}") for k in range(2)]
    sizes = labelled.groupBy("key", "group").agg(F.count(F.lit(1)).alias("_n"), *members)
    whole = [F.sum("_n").alias("_all"), *[F.bit_xor(f"_m{k}").alias(f"_m{k}") for k in range(2)]]
    mixed = sizes.groupBy("key").agg(F.max_by("group", F.struct("_n", "group")).alias("main"), F.count(F.lit(1)).alias("_groups"), *whole).where("_groups > 1")
    # The shingles of a passage are mostly in the same sets; one of such equal lists stands for all.
    mixed = mixed.groupBy("_all", "_m0", "_m1").agg(F.min("key").alias("key"), F.first("main").alias("main"), F.count(F.lit(1)).alias("_lists")).select("key", "main", "_lists")
    # A sketch with about as many bits as its set has shingles still tells most others apart.
    # Small sets get more: near copies just short of the bound would else meet a whole group.
    words = F.greatest(F.lit(SMALL_SKETCH), F.least(F.size("sketch"), F.pow(2, F.ceil(F.log2(F.col("n") / 64))))).cast("int")
    fitting = nodes.select("node", "n", _folded(F.col("sketch"), words).alias("sketch"))
    labelled = stored(labelled.join(mixed, "key").join(fitting, "node"), "mixed_postings")
    x, y = labelled.where("group != main").alias("x"), labelled.alias("y")
    once = (F.col("y.group") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.group") != F.col("y.group")) & once & _sketches_allow("x", "y", percent))
    a, b = F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")
    pairs = pairs.select(a, b, F.col("x._lists").alias("_lists"), F.least("x.need", "y.need").alias("need")).groupBy("a", "b").agg(F.sum("_lists").alias("_shared"), F.first("need").alias("need"))
    more = stored(_verified(docs, pairs.where("_shared >= need").select("a", "b"), nodes, size, percent), "other_links")

    groups = connected_components(links.union(more))
    labelled = signed.select("doc_id", "n", "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = labelled.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("_least"))
    found = labelled.join(least, "group", "left")
    return found.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("_least")).otherwise(F.col("doc_id")).alias("component_id"))
