"""repforge: turn messy report exports into clean, warehouse-ready Spark tables.

Everything is a composable ``DataFrame -> DataFrame`` transformation or a
``Column -> Column`` expression built from native Spark functions, so the same
code runs on a laptop session or a large cluster.

Subpackages:

* ``functions``  column expressions: number, date, phone and text cleaning
* ``operators``  table transformations: schema repair, casts, calendars,
  unions, record flattening, forward fill, safe per-row maps
* ``sources``    readers for export listings, raw lines, delimited files, JDBC
* ``sinks``      warehouse loads: partitioned, chunked, policy-driven, JDBC
* ``plans``      the reporting jobs over the marketing tables
* ``streaming``  incremental versions of the ingest and totals jobs
"""

__version__ = "0.1.0"
