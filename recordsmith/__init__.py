"""recordsmith: Spark jobs that turn flat extracts, message topics and stored web
pages into clean records and JSON documents.

The package is organised by role:

* ``sources``   -- readers and writers (CSV, Parquet, JSON Lines, topics, SQL views)
* ``functions`` -- column expressions (cleaning, JSON packing, release parsing)
* ``operators`` -- table-to-table operators (joins, profiles, row ids, ledgers,
  HTML extraction, link graphs)
* ``plans``     -- end-to-end batch jobs (entity documents, trip topic, releases)
* ``streaming`` -- Structured Streaming versions of the topic and release jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
