"""A Spark session configured for the counting jobs.

The settings matter more as data grows:

* adaptive execution re-plans at run time: it coalesces small shuffle
  partitions, splits skewed ones in joins, and sizes them near
  ``advisory_partition_bytes``;
* scans split files into ``max_partition_bytes`` pieces, so a task's input
  fits in memory whatever the file sizes;
* session time is UTC (all day and hour boundaries in the jobs are UTC);
* the web UI is off unless asked for.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024


def build_session(
    app_name: str = "geotally",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    advisory_partition_bytes: int = 128 * MB,
    max_partition_bytes: int = 128 * MB,
    checkpoint_dir: str | None = None,
    ui: bool = False,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``shuffle_partitions`` is the initial partition count before adaptive
    coalescing; by default Spark's own setting is kept. ``checkpoint_dir``
    should name shared storage on a cluster; queries that keep tables write
    under it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "true" if ui else "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(int(shuffle_partitions))
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
