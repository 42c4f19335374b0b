"""tillsync: incremental retail data loads as Spark DataFrame jobs.

The package extracts point-of-sale lines, bill collections, loyalty members,
items and sites (from tables or from landed, encrypted API responses),
decrypts and parses the payloads on the executors, shapes and masks the
rows, and writes them to keyed stores, search indexes, JDBC tables and daily
CSV archives, with audit counts and replay-safe cursors.

Layout:

* ``functions``  column expressions (dates, crypto, payload parsing, ids)
* ``sources``    table readers, landed-response decoding, extracts, JDBC scans
* ``operators``  DataFrame -> DataFrame transformations and aggregates
* ``sinks``      keyed upserts, search index, CSV archive, JDBC, load log
* ``plans``      runnable jobs taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming loads and monitors
"""

__version__ = "0.1.0"
