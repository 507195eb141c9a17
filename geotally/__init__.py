"""geotally: word and photo-tag counting on Spark.

The library turns raw text lines and tab-separated photo metadata into
word counts, per-country tag counts and per-country tag rankings. Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans, prunes and parallelises the work.

Sub-packages:

* ``geotally.functions`` - column expressions (Java-compatible trimming,
  number parsing, tag decoding).
* ``geotally.sources`` - readers for the landed tables and text files, and
  the text sinks the batch jobs write.
* ``geotally.operators`` - table operators: tokenising, spatial lookup,
  tag extraction, counting, ranking, sketches and keyed tables.
* ``geotally.plans`` - the end-to-end queries and the batch job entry points.
* ``geotally.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
