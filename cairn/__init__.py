"""cairn: table cleaning and analysis jobs on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

- ``cairn.functions``: column expressions (text to integer, percentages, day-first
  times, address parts, HTML extraction helpers).
- ``cairn.operators``: reusable relational building blocks (cleaning, joins,
  rankings, running totals, distributions, schema checks).
- ``cairn.sources``: readers and writers (Parquet tables, CSV, JDBC, published
  table versions).
- ``cairn.plans``: the analyses themselves, grouped by subject: epidemic panel,
  property sales, photo-sharing engagement and product prices.
- ``cairn.streaming``: the continuously running price history.
"""
