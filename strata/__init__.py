"""strata: a PySpark lakehouse for commerce transactions and support-document retrieval.

Layers:

* ``sources``   - readers: landed API pages, paged API fetch, file drops, documents, tables.
* ``functions`` - column expressions and small per-row helpers (timestamps, vectors, chunker, encoder).
* ``operators`` - DataFrame -> DataFrame transformations (flattening, merges, SCD2, marts, search).
* ``sinks``     - writers: date-partitioned lake, fact layout, JSON Lines, new-location table states.
* ``streaming`` - Structured Streaming jobs over the clickstream.
* ``plans``     - named jobs of ``(spark, root)`` that bind operators to the tables under ``root``.
"""

__all__ = ["session"]
