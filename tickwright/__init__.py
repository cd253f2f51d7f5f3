"""Daily equity prices on Spark: quote documents to adjusted returns.

Modules:

- ``functions``: column expressions (numeral parsing, rounding rules,
  calendar parts, return base dates, ticker cleaning).
- ``sources``: landed-table readers, dated CSV snapshots, stored tables and
  the parallel remote fetch.
- ``operators``: DataFrame operators for documents, bars, splits, adjusted
  prices, returns, roll-ups, quality reports, sketches and the universe.
- ``plans``: multi-step jobs (daily refresh, incremental merge, replay of
  runs, resuming a stopped fetch run) and the shared lazy views of a folder.
- ``streaming``: Structured Streaming maintenance of the fact table, the
  split table and run tallies.
- ``queries``: every named job as a function of ``(spark, folder)``.
- ``oracle_sql``: DuckDB statements stating what many jobs return, used as
  tests.
"""
