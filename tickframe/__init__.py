"""tickframe: equity trade and quote processing on Apache Spark.

The package turns raw CSV and JSON market-data feeds into typed events,
publishes corrected daily trade and quote tables, and enriches every quote
with the latest trade price, a 30-minute moving average and the move against
the prior day's close.  Everything is expressed as DataFrame transformations
so that Catalyst and Tungsten plan and run the work on a cluster.

Layout:

* ``functions`` - column expressions (text stripping, field parsing, time
  arithmetic, exact decimal means).
* ``sources`` - readers and writers for feeds, staging and daily tables.
* ``operators`` - reusable DataFrame -> DataFrame operators (deduplication,
  moving averages, as-of joins, bars, data-quality checks, sketches).
* ``plans`` - end-to-end jobs and named reports taking ``(spark, root)``.
* ``streaming`` - Structured Streaming versions of the continuous jobs.
"""

__all__ = ["schema"]
