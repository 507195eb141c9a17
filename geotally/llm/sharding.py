"""Split a table into sorted shards of nearly equal bytes.

A histogram sort: count the exact bytes below candidate key boundaries over
all partitions, narrow each boundary's bracket, and repeat until every
splitter meets the tolerance. Then all rows move once, in key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.frames import stored

_HALF, _WORD = 1 << 63, 1 << 64
#: Keys around a target that the driver may fetch.
FETCHED_KEYS = 5000


def _code(major: int, minor: int) -> int:
    return (major + _HALF) * _WORD + minor + _HALF


def _upto(code: int):
    """Condition: the row's key is at most the key with this code."""
    major, minor = divmod(code, _WORD)
    major, minor = F.lit(major - _HALF).cast("bigint"), F.lit(minor - _HALF).cast("bigint")
    return (F.col("_major") < major) | ((F.col("_major") == major) & (F.col("_minor") <= minor))


def byte_splitters(keyed: DataFrame, parts: int, tolerance: float = 0.001, probes: int = 16) -> list[int]:
    """Keys after which ``parts`` ranges of nearly equal bytes end, as numbers.

    ``keyed`` has ``_major``, ``_minor`` and ``_size``. Each pass returns one
    row of sums. A splitter is final once it is off its target by at most
    ``tolerance`` of a part. When few keys are left around a target, they are
    fetched and the best of them taken.
    """
    key = F.struct("_major", "_minor")
    total, low, high = keyed.agg(F.sum("_size"), F.min(key), F.max(key)).first()
    if total is None:
        return []
    targets = [total * k / parts for k in range(1, parts)]
    chosen: dict[int, int] = {}
    # By target: the first and last key that may hold it, and the bytes below the first.
    brackets = {k: (_code(*low), _code(*high), 0) for k in range(len(targets))}
    while brackets:
        tried = {k: [low + (high - low) * i // probes for i in range(1, probes)] for k, (low, high, _) in brackets.items()}
        codes = sorted({c for cs in tried.values() for c in cs})
        below = dict(zip(codes, keyed.agg(*[F.coalesce(F.sum(F.when(_upto(c), F.col("_size"))), F.lit(0)) for c in codes]).first(), strict=True))
        for k, cs in tried.items():
            low, high, before = brackets[k]
            best = min(cs, key=lambda c: abs(below[c] - targets[k]))
            if abs(below[best] - targets[k]) <= tolerance * total / parts:
                chosen[k] = best
                del brackets[k]
                continue
            under = [c for c in cs if below[c] <= targets[k]]
            over = [c for c in cs if below[c] > targets[k]]
            brackets[k] = (under[-1] + 1 if under else low, over[0] if over else high, below[under[-1]] if under else before)
        if not brackets:
            break
        # The keys that really stand inside a bracket tighten it, however unevenly keys lie.
        inside = {k: ~_upto(low - 1) & _upto(high) for k, (low, high, _) in brackets.items()}
        found = keyed.agg(*[f(F.when(c, key)) for c in inside.values() for f in (F.min, F.max, F.count)]).first()
        for i, k in enumerate(inside):
            low, high, n = found[3 * i : 3 * i + 3]
            before = brackets[k][2]
            brackets[k] = (_code(*low), _code(*high), before)
            if n <= FETCHED_KEYS or low == high:
                ends = [(before, _code(*low) - 1)]
                for major, minor, size in keyed.where(inside[k]).groupBy("_major", "_minor").agg(F.sum("_size")).orderBy("_major", "_minor").collect():
                    ends.append((ends[-1][0] + size, _code(major, minor)))
                chosen[k] = min(ends, key=lambda e: abs(e[0] - targets[k]))[1]
                del brackets[k]
    return [chosen[k] for k in range(len(targets))]


def shard_by_bytes(df: DataFrame, size: str, major: str, minor: str, shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Rows are sorted by the whole-number columns ``major`` and ``minor`` (null
    counts as the least number) over all shards; the shards' sums of ``size``
    differ by little more than ``tolerance`` of a shard, or by one row. A value
    of ``major`` that holds many rows is divided by ``minor``. Rows that agree
    in both stay in one shard. An empty table gives an empty result. Columns
    named ``shard`` or ``slot`` are replaced.
    """
    least = F.lit(-_HALF).cast("bigint")
    rows = df.drop("shard", "slot")
    rows = stored(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.coalesce(F.col(major).cast("bigint"), least).alias("_major"), F.coalesce(F.col(minor).cast("bigint"), least).alias("_minor"), F.col(size).cast("bigint").alias("_size")), "shard_rows")
    splitters = byte_splitters(rows.select("_major", "_minor", "_size"), shards, tolerance)
    shard = sum(((~_upto(c)).cast("int") for c in splitters), F.lit(0))
    moved = rows.withColumn("shard", shard).repartitionByRange("shard", "_major", "_minor").sortWithinPartitions("shard", "_major", "_minor")
    # The id counts rows within a task's partition, and partitions follow the key order.
    moved = stored(moved.select("row", "shard", F.monotonically_increasing_id().alias("_at")), "sharded_rows").withColumn("_task", F.shiftright("_at", 33))
    runs = moved.groupBy("shard", "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("shard", "_task", (F.col("_first") - before).alias("_offset"))  # one row per task and shard
    return moved.join(F.broadcast(runs), ["shard", "_task"]).select("row.*", "shard", (F.col("_at") - F.col("_offset")).alias("slot"))
