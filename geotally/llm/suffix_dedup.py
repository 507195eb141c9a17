"""Remove long byte strings that already stand in an earlier document.

Comparing every suffix with every other is out of reach, so places are chosen
by content: of the 20-byte strings in each window, the one with the least hash
is its anchor. Equal windows have equal anchors at equal offsets, wherever they
stand. Anchors that only one document has rule their windows out; the others'
surroundings are suffix-sorted, task by task, to find equal windows.

The sort compares suffixes by prefix hashes: a binary search over lengths finds
how far two agree, so a comparison takes a few steps however long the match.
Neighbours found equal are compared byte by byte before they count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.llm.frames import long_rows, stored, with_columns
from geotally.llm.hashing import mix, prefix_sums, range_hashes, text_chunks
from geotally.llm.shared_keys import shared_keys, short_keys

ANCHOR = 20
#: Contexts that a task remembers, so that it sends each of them once; about 100 MB.
REMEMBERED = 1_000_000
#: Groups of anchors for each shuffle partition; a task sorts one group at a time.
GROUPS = 8
#: Contexts of one anchor that a task may get together; those of commoner anchors are split up.
CONTEXTS_TOGETHER = 1000
#: One context in this many is looked at to find the common anchors.
LOOKED_AT = 16
#: Neighbouring windows that stay together when a context is split.
WINDOWS_TOGETHER = 4


def anchored_blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first and last start, anchor and its hash."""
    n, reach = len(data), length - ANCHOR + 1  # anchors a window can have
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
    at = np.arange(n - ANCHOR + 1)
    hashes = mix(range_hashes(prefix_sums(data), at, at + ANCHOR))
    least = (hashes >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(anchors))
    text = np.searchsorted(offsets, starts, side="right") - 1
    whole = starts + length <= offsets[text + 1]
    starts, anchors, text = starts[whole], anchors[whole], text[whole]
    if not len(starts):
        return text, starts, starts, anchors, hashes[:0]
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[first[1:], len(starts)] - 1
    return text[first], starts[first], starts[last], anchors[first], hashes[anchors[first]]


def common_lengths(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common, up to ``most``."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = range_hashes(sums, a, a + middle) == range_hashes(sums, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, sums: np.ndarray, places: np.ndarray, groups: np.ndarray, most: int) -> np.ndarray:
    """Order that sorts the suffixes at ``places`` by their first ``most`` bytes within ascending ``groups``.

    A bottom-up mergesort. In a merge, every suffix finds its rank in the other
    run by binary search; all groups and runs advance together.
    """
    order = np.arange(len(places))
    first = np.searchsorted(groups, groups, side="left")
    size = np.searchsorted(groups, groups, side="right") - first
    run = 1
    while len(size) and run < size.max():
        slot = np.flatnonzero(size > run)
        inner = slot - first[slot]
        left = (inner // run) % 2 == 0
        other = first[slot] + np.minimum((inner // run ^ 1) * run, size[slot])
        low, high = other.copy(), np.minimum(other + run, first[slot] + size[slot])
        mine = places[order[slot]]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            x, y = mine[open_], places[order[middle]]
            same = common_lengths(sums, x, y, most)
            inside = np.minimum(same, most - 1)
            before = np.where(same < most, data[y + inside] < data[x + inside], ~left[open_])
            low[open_], high[open_] = np.where(before, middle + 1, low[open_]), np.where(before, high[open_], middle)
        start = first[slot] + inner // (2 * run) * 2 * run
        merged = order.copy()
        merged[start + inner % run + low - other] = order[slot]
        order, run = merged, run * 2
    return order


def first_owners(contexts: list[bytes], anchors: np.ndarray, keys: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The least owner of every window of the contexts: context, first and last window, owner.

    Two windows can be equal only if they lie equally far from equal anchors.
    """
    sizes = np.array([len(c) for c in contexts])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(contexts), np.uint8)
    windows = sizes - length + 1
    context = np.repeat(np.arange(len(contexts)), windows)
    window = np.arange(len(context)) - np.repeat(np.cumsum(windows) - windows, windows)
    shift = window - anchors[context]
    by_group = np.lexsort((shift, keys[context]))
    k, s = keys[context][by_group], shift[by_group]
    groups = np.cumsum(np.r_[0, (k[1:] != k[:-1]) | (s[1:] != s[:-1])])
    places = (begins[context] + window)[by_group]
    order = sort_suffixes(data, prefix_sums(data), places, groups, length)
    places, groups, at = places[order], groups[order], by_group[order]
    same = groups[1:] == groups[:-1]
    pairs = np.flatnonzero(same)
    for first in range(0, len(pairs), 1 << 16):  # collision check, byte by byte
        part = pairs[first : first + (1 << 16)]
        reach = np.arange(length)
        same[part] = (data[places[part][:, None] + reach] == data[places[part + 1][:, None] + reach]).all(axis=1)
    starts = np.flatnonzero(np.r_[True, ~same])
    least = np.empty(len(at), np.int64)
    least[at] = np.repeat(np.minimum.reduceat(owners[context[at]], starts), np.diff(np.r_[starts, len(at)]))
    first = np.flatnonzero(np.r_[True, (context[1:] != context[:-1]) | (least[1:] != least[:-1])])
    last = np.r_[first[1:], len(context)] - 1
    return context[first], window[first], window[last], least[first]


def split_common(sent: DataFrame, length: int) -> DataFrame:
    """Split the contexts of common anchors, so that their windows spread over many tasks.

    A part holds a few neighbouring windows. Its ``key`` is a hash of the bytes
    that these share, which are nearly all of a window, where an anchor is only
    20 bytes. Windows that are equal lie equally far from the anchor, so they
    are in parts with one key. New columns are ``part_id``, the same for equal
    parts, and ``at``, where the part starts in its context.
    """
    looked_at = sent.where(F.pmod("context_id", F.lit(LOOKED_AT)) == 0).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    common = looked_at.where(F.col("n") * LOOKED_AT > CONTEXTS_TOGETHER).select("key", F.lit(True).alias("common"))
    parts = F.sequence(F.lit(0), F.lit((length - ANCHOR) // WINDOWS_TOGETHER))
    sent = sent.join(F.broadcast(common), "key", "left").withColumn("part", F.explode(F.when(F.col("common"), parts).otherwise(F.array(F.lit(-1)))))
    whole, size = F.col("part") < 0, F.octet_length("context")
    last = (F.col("anchor") - F.col("part") * WINDOWS_TOGETHER).cast("int")  # where the part's last window starts
    sent = sent.withColumns({"at": F.when(whole, 0).otherwise(F.greatest(F.lit(0), last - WINDOWS_TOGETHER + 1)), "end": F.when(whole, size).otherwise(F.least(size, last + length))})
    sent = sent.where(F.col("end") - F.col("at") >= length)
    sent = sent.withColumn("key", F.when(whole, F.col("key")).otherwise(F.xxhash64("part", F.substring("context", last + 1, F.lit(length - WINDOWS_TOGETHER + 1)))))
    sent = sent.withColumns({"context": F.when(whole, F.col("context")).otherwise(F.substring("context", F.col("at") + 1, F.col("end") - F.col("at"))), "anchor": F.col("anchor") - F.col("at")})
    part_id = F.when(whole, F.col("context_id")).otherwise(F.xxhash64("anchor", "context"))
    return sent.select("context_id", F.col("at").cast("bigint").alias("at"), part_id.alias("part_id"), "owner", "anchor", "key", "context")


def _cut(text: bytes, spans: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the spans, the bytes removed and the number of runs."""
    if not len(spans):
        return text, 0, 0
    edges = np.zeros(len(text) + 1, np.int32)
    np.add.at(edges, spans[:, 0], 1)
    np.add.at(edges, spans[:, 1], -1)
    gone = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum())


def drop_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept`` (binary; a cut may split a character), one row for every row.
    Strings are judged on the input and never cross documents. A null text is
    empty; a null id counts as the largest. Rows that share an id never remove
    from each other.
    """
    last = F.lit((1 << 63) - 1).cast("bigint")
    docs = long_rows(docs).select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", last).alias("owner"), F.xxhash64("text").alias("text_id"))
    # Texts are the same if 60 bits of their SHA-256 agree too.
    digest = F.conv(F.substring(F.sha2("text", 256), 1, 15), 16, 10).cast("bigint").alias("digest")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for _, data, offsets in text_chunks(batch.column(1)):
                texts, _, _, _, hashes = anchored_blocks(data, offsets, length)
                at = np.searchsorted(texts, np.arange(len(offsets)))
                keys += [hashes[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary())], ["owner", "keys"])

    # Of equal texts only the first is looked at; it has all that the others could match.
    firsts = stored(docs.select("owner", "text_id", digest).groupBy("text_id", "digest").agg(F.min("owner").alias("owner")), "first_texts")
    shared = shared_keys(docs.select("text_id", "text").mapInArrow(keys_of, "owner long, keys binary"), buckets)
    shared = shared.groupBy(F.col("owner").alias("text_id")).agg(F.collect_set("key").alias("keys"))
    shared = stored(shared.join(firsts.drop("digest"), "text_id"), "shared_anchors")

    def contexts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            owners, ids = batch.column(0), batch.column(1)
            for first, data, offsets in text_chunks(batch.column(2)):
                texts, starts, ends, anchors, hashes = anchored_blocks(data, offsets, length)
                short = short_keys(hashes, buckets)
                at = np.searchsorted(texts, np.arange(len(offsets)))
                asked = [np.isin(short[a:b], batch.column(3)[first + i].values.to_numpy()) for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True))]
                kept = np.flatnonzero(np.concatenate([np.zeros(0, bool), *asked]))
                starts, ends, anchors, hashes = starts[kept], ends[kept] + length, anchors[kept], hashes[kept]
                named = mix(range_hashes(prefix_sums(data), starts, ends) + (anchors - starts).astype(np.uint64)).astype(np.int64)
                rows, whole, context = pa.array(first + texts[kept]), data.tobytes(), []
                for name, a, b in zip(named.tolist(), starts.tolist(), ends.tolist(), strict=True):
                    context.append(None if name in seen else whole[a:b])
                    seen.add(name)
                if len(seen) > REMEMBERED:
                    seen.clear()
                again = np.array([c is None for c in context], bool)
                columns = [owners.take(rows), ids.take(rows), pa.array(starts - offsets[texts[kept]]), pa.array(named), pa.array(anchors - starts, mask=again), pa.array(hashes.astype(np.int64), mask=again), pa.array(context, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["owner", "text_id", "start", "context_id", "anchor", "key", "context"])

    # A task sees its texts by ascending owner, so the row that brings a context along has the least owner there.
    found = docs.select("owner", "text_id", "text").join(shared, ["owner", "text_id"]).select("owner", "text_id", "text", "keys").sortWithinPartitions("owner", "text_id")
    found = stored(found.mapInArrow(contexts_of, "owner long, text_id long, start long, context_id long, anchor long, key long, context binary"), "contexts")

    def owners_of(table: pa.Table) -> pa.Table:
        # Every task may have sent the same context once; the least owner stands for all.
        ids, contexts, at, owners = (table[c].to_numpy() for c in ("part_id", "context_id", "at", "owner"))
        order = np.lexsort((at, contexts, ids))
        ids, contexts, at, owners = ids[order], contexts[order], at[order], owners[order]
        new = np.r_[True, ids[1:] != ids[:-1]]
        one = table.select(["anchor", "key", "context"]).take(pa.array(order[new]))
        part, first, end, least = first_owners(one["context"].to_pylist(), one["anchor"].to_numpy(), one["key"].to_numpy(), np.minimum.reduceat(owners, np.flatnonzero(new)), length)
        # Equal parts may come from several contexts, each of which gets what was found.
        distinct = new | np.r_[True, (contexts[1:] != contexts[:-1]) | (at[1:] != at[:-1])]
        asking, contexts, at = (np.cumsum(new) - 1)[distinct], contexts[distinct], at[distinct]
        begins = np.searchsorted(part, asking)
        n = np.searchsorted(part, asking, side="right") - begins
        found = np.arange(n.sum()) + np.repeat(begins - np.cumsum(n) + n, n)
        at = np.repeat(at, n)
        return pa.table({"context_id": np.repeat(contexts, n), "first": at + first[found], "end": at + end[found] + length, "least": least[found]})

    sent = split_common(found.where(F.col("context").isNotNull()).select("context_id", "owner", "anchor", "key", "context"), length)
    runs = sent.withColumn("bucket", F.pmod("key", F.lit(buckets * GROUPS))).groupBy("bucket").applyInArrow(owners_of, "context_id long, first long, end long, least long")
    # Written first, so that the contexts' shuffle files are gone when the joins make theirs.
    runs = stored(runs, "least_owners")
    spans = found.select("owner", "text_id", "start", "context_id").join(runs, "context_id").where("least < owner")
    spans = spans.groupBy("owner", "text_id").agg(F.flatten(F.collect_list(F.array(F.col("start") + F.col("first"), F.col("start") + F.col("end")))).alias("spans"))
    later = docs.select("owner", "text_id", digest, F.octet_length("text").cast("bigint").alias("_n")).distinct().join(firsts.withColumnRenamed("owner", "_first"), ["text_id", "digest"])
    later = later.where((F.col("owner") > F.col("_first")) & (F.col("_n") >= length)).select("owner", "text_id", F.array(F.lit(0).cast("bigint"), F.col("_n")).alias("spans"))
    spans = stored(spans.union(later), "repeated_spans")

    def cut(batches):
        for texts, spans in batches:
            rows = [_cut((t.as_py() or "").encode(), s.values.to_numpy().reshape(-1, 2) if s.is_valid else ()) for t, s in zip(texts, spans, strict=True)]
            kept, removed, runs = zip(*rows, strict=True) if rows else ((), (), ())
            yield [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]

    fields = [T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]
    done = with_columns(docs.join(spans, ["owner", "text_id"], "left").withColumn("n_bytes", F.octet_length("text").cast("bigint")), ["text", "spans"], fields, cut)
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
