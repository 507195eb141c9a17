"""Find the keys that more than one owner has, without moving every pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "bucket int, owners binary, places binary, keys binary, both binary"
#: Keys that a task packs together.
KEYS_AT_ONCE = 500_000


def short_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The form in which keys are compared: bucket and 32 bits of the 64."""
    return ((keys % np.uint64(buckets)) << np.uint64(32) | (keys >> np.uint64(32))).astype(np.int64)


def shared_keys(keyed: DataFrame, buckets: int) -> DataFrame:
    """``(owner, key)``, each once, for every short key that at least two owners have.

    ``keyed`` has ``owner`` (bigint) and ``keys`` (binary, unsigned 64-bit
    hashes). Each task sends a key once, with one owner, however many of its
    owners have it, so a key that is everywhere costs one entry a batch. About
    one key in ``2**32 * buckets / keys`` is kept by chance; what follows must
    compare the real keys or texts.
    """

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        owners, lists, n = [], [], 0
        for batch in batches:
            owners.append(batch.column(0).to_numpy(zero_copy_only=False))
            lists += [np.frombuffer(k.as_py() or b"", dtype=np.uint64) for k in batch.column(1)]
            n += sum(map(len, lists[-batch.num_rows :])) if batch.num_rows else 0
            if n >= KEYS_AT_ONCE:
                yield np.concatenate(owners), lists
                owners, lists, n = [], [], 0
        if owners:
            yield np.concatenate(owners), lists

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owners, lists in gathered(batches):
            keys = short_keys(np.concatenate([np.zeros(0, np.uint64), *lists]), buckets)
            rows = np.repeat(np.arange(len(owners), dtype=np.uint32), [len(k) for k in lists])
            order = np.argsort(keys, kind="stable")
            keys, rows = keys[order], rows[order]
            firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
            held = owners[rows]
            several = np.minimum.reduceat(held, firsts) != np.maximum.reduceat(held, firsts) if len(firsts) else firsts.astype(bool)
            again = np.repeat(several, np.diff(np.r_[firsts, len(keys)]))
            again[firsts] = False  # these owners learn it from here; the first of a key asks with it
            edges = np.searchsorted(keys >> 32, np.arange(buckets + 1))
            starts = np.searchsorted(firsts, edges)
            out = []
            for b in range(buckets):
                at, more = firsts[starts[b] : starts[b + 1]], np.flatnonzero(again[edges[b] : edges[b + 1]]) + edges[b]
                if len(at):
                    used, places = np.unique(rows[np.r_[at, more]], return_inverse=True)
                    short = np.r_[keys[at], keys[more]].astype(np.uint32)
                    kinds = np.r_[several[starts[b] : starts[b + 1]].astype(np.uint8), np.full(len(more), 2, np.uint8)]
                    out.append((b, owners[used].tobytes(), places.astype(np.uint32).tobytes(), short.tobytes(), kinds.tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int32(), *[pa.binary()] * 4], strict=True)], ["bucket", "owners", "places", "keys", "both"])

    def meet(table: pa.Table) -> pa.Table:
        owners, keys, kinds = [], [], []
        for row in table.select(["owners", "places", "keys", "both"]).to_pylist():
            owners.append(np.frombuffer(row["owners"], np.int64)[np.frombuffer(row["places"], np.uint32)])
            keys.append(np.frombuffer(row["keys"], np.uint32))
            kinds.append(np.frombuffer(row["both"], np.uint8))
        owners, keys, kinds = np.concatenate(owners), np.concatenate(keys), np.concatenate(kinds)
        order = np.argsort(keys, kind="stable")
        owners, keys, kinds = owners[order], keys[order], kinds[order]
        firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        several = (np.minimum.reduceat(owners, firsts) != np.maximum.reduceat(owners, firsts)) | (np.maximum.reduceat(kinds, firsts) > 0)
        kept = np.repeat(several, np.diff(np.r_[firsts, len(keys)]))
        owners, keys = owners[kept], keys[kept]
        order = np.lexsort((owners, keys))  # several tasks may have sent the same owner
        owners, keys = owners[order], keys[order]
        new = np.r_[True, (owners[1:] != owners[:-1]) | (keys[1:] != keys[:-1])][: len(keys)]
        bucket = table["bucket"][0].as_py()
        return pa.table({"owner": owners[new], "key": keys[new].astype(np.int64) | (bucket << 32)})

    return keyed.select("owner", "keys").mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(meet, "owner long, key long")
