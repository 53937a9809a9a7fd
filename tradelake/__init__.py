"""tradelake: apartment-sale data on Spark.

The package ingests landed apartment-sale API responses (XML), keeps a typed
trade table current in batch or as a stream, answers price-history queries and
covers the warehouse work around that table: keyed loads, personal-data-free
views, checked summary tables, spreadsheet cleaning and file exports.

Layout:

- ``functions``: Column-to-Column expressions (parsing, dates, cell cleaning).
- ``sources``: readers with declared schemas (landed responses, XML items,
  the area-code registry, spreadsheet grids, JSON Lines files, JDBC).
- ``operators``: DataFrame-to-DataFrame building blocks (fetch selection,
  trade parsing, districts, price series, keyed merges, statistics).
- ``sinks``: writers (CSV snapshots, JSON Lines, JDBC, dataset publishing,
  spreadsheet tabs).
- ``plans``: multi-step jobs (full refresh, loads, checked summaries).
- ``streaming``: the incremental ingest and its running totals.
- ``jobs``: one function per named job, taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
