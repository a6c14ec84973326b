"""tradeloom: turn stored pages of a B2B trade directory into a clean product catalog with Spark.

Subpackages:

- ``functions``: column expressions (price parsing, white-space rules, slugs, response classes, URL resolution).
- ``sources``: readers and writers (seed files, JSON feeds, partitioned batches, JDBC, stored tables).
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, deduplication, frontier joins, HTML extraction,
  sketches, graph and history operators).
- ``plans``: whole jobs of ``(spark, data_dir)`` that read the stored tables and return a result DataFrame.
- ``streaming``: Structured Streaming jobs that keep results current as files or fetch results land.
"""

__version__ = "0.1.0"
