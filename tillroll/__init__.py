"""tillroll: retail warehouse loading, checking and sales analytics on Spark.

The package turns delivered point-of-sale, product hierarchy and cost files into
typed tables, checks them for missing values, duplicate keys, orphaned keys and
bad types, stages the product hierarchy one table per level, and builds sales
rollups and analyses by site, product and fiscal calendar. Every job is a
DataFrame plan, so Spark distributes it.

Subpackages:

- ``functions``: column expressions shared by all jobs (number and date reading).
- ``sources``: reading the input tables and parsing delivered delimited lines.
- ``operators``: DataFrame-to-DataFrame analyses and checks.
- ``plans``: jobs that write tables and folders (loads, staging, exports, the nightly run).
- ``streaming``: Structured Streaming versions of the rollup, dedup, upsert and loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
