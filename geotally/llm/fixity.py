"""Pack pages into WARC archives and audit replicas of them.

Each replica hashes its records. Records that start in the same stretch of an
archive form a leaf of its Merkle tree, and every node above hashes an ordered
range of up to 16 nodes. Replicas that agree have equal roots; where they
don't, only the branches that differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.frames import stored

LEAF_BYTES = 1 << 18
FANOUT = 16


def warc_records(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """``(archive, offset, page_id, record)``: pages as WARC resource records.

    Pages go to archives by id, ``per_archive`` ids each; pages without an id
    share those of id 0. A null page is a record without a body. Records stand
    one after the other, in order of id, address and body.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"))
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    rows = pages.select("page_id", F.floor(F.coalesce("page_id", F.lit(0)) / per_archive).alias("archive"), F.concat(F.encode(head, "UTF-8"), body, end).alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum(F.length("record")).over(before), F.lit(0)).alias("offset"), "page_id", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """One short row per record: its place, length and SHA-256."""
    return records.select("archive", "offset", "page_id", F.length("record").alias("length"), F.sha2("record", 256).alias("hash"))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Hash each run of ``width`` positions to one node, in order."""
    children = F.array_sort(F.collect_list(F.struct("at", "hash")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["at"].cast("string"), c["hash"])), ",")
    return nodes.groupBy("archive", F.floor(F.col("at") / width).alias("node")).agg(F.sha2(joined, 256).alias("hash")).withColumnRenamed("node", "at")


def _differing(left: DataFrame, right: DataFrame, within: DataFrame | None, width: int) -> DataFrame:
    """Positions whose hashes differ or that one side lacks, below the nodes of ``within``."""
    if within is not None:
        marked = within.select("archive", F.col("at").alias("_up"))
        left, right = (side.withColumn("_up", F.floor(F.col("at") / width)).join(marked, ["archive", "_up"], "left_semi") for side in (left, right))
    both = left.select("archive", "at", F.col("hash").alias("_left")).join(right.select("archive", "at", F.col("hash").alias("_right")), ["archive", "at"], "full")
    return both.where(~F.col("_left").eqNullSafe(F.col("_right"))).select("archive", "at")


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas: one row per archive and offset.

    Returns ``archive``, ``offset``, ``page_id``, ``finding`` and both lengths
    and hashes. ``finding`` is ``changed``, or ``missing`` or ``extra`` for a
    record that only the first or only the second replica has at that offset.
    Equal or empty replicas give no rows.
    """
    sides = [stored(record_hashes(r), "record_hashes") for r in (first, second)]
    trees = [[stored(_parents(s.withColumn("hash", F.concat_ws(":", "length", "hash")).withColumn("at", F.col("offset")), LEAF_BYTES), "merkle_leaves")] for s in sides]
    last = max((t[0].agg(F.max("at")).first()[0] or 0) for t in trees)
    while last:
        last //= FANOUT
        for tree in trees:
            tree.append(_parents(tree[-1], FANOUT))
    differing = None
    for left, right in zip(*(reversed(t) for t in trees), strict=True):
        differing = stored(_differing(left, right, differing, FANOUT), "merkle_differences")

    marked = differing.select("archive", F.col("at").alias("_leaf"))
    found = []
    for side, name in zip(sides, ("first", "second"), strict=True):
        below = side.withColumn("_leaf", F.floor(F.col("offset") / LEAF_BYTES)).join(marked, ["archive", "_leaf"], "left_semi")
        found.append(below.select("archive", "offset", F.col("page_id").alias(f"_{name}"), F.col("length").alias(f"{name}_length"), F.col("hash").alias(f"{name}_hash")))
    both = found[0].join(found[1], ["archive", "offset"], "full").where(~F.col("first_hash").eqNullSafe(F.col("second_hash")))
    finding = F.when(F.col("second_hash").isNull(), "missing").when(F.col("first_hash").isNull(), "extra").otherwise("changed")
    return both.select("archive", "offset", F.coalesce("_first", "_second").alias("page_id"), finding.alias("finding"), "first_length", "second_length", "first_hash", "second_hash")
