"""movielake: a movie-catalogue data lake built on Spark.

The package reads the title and people dumps, a folder (or table) of JSON movie
documents and a feed of rating readings, models them as a partitioned Parquet
star schema and answers reports and analytics over it.  Every step is a
DataFrame or SQL operation, so Catalyst plans it and Spark runs it distributed.

Layout:

* ``sources``   - readers for the dumps, the documents and the feed, with the
  typing rules that turn null tokens and malformed numbers into nulls.
* ``functions`` - column expressions shared by the readers and builders.
* ``operators`` - reusable DataFrame operators (top-k, gathered lists, latest
  row per key, graph iterations, approximate summaries).
* ``plans``     - the lake tables, reports, checks and analytics.
* ``sinks``     - writers and readers of the lake's Parquet tables.
* ``streaming`` - Structured Streaming jobs over the reading feed and the
  landing folder of documents.
"""

from movielake.config import Scope

__all__ = ["Scope"]
