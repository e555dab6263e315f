"""tunegraph: music-artist harvesting, graph enrichment and view building on Spark.

The package turns playlist manifests into artist credits, enriches artists from a
knowledge graph stored as a table of triples, lands topic messages, and joins
everything into a deduplicated artist view.  Every job is a function from
DataFrames to DataFrames built on Spark's DataFrame API; the ``plans`` package
wires them to tables on disk.

Sub-packages:

* ``functions`` -- column expressions (text, dates, JSON, CSV, request URLs).
* ``operators`` -- reusable DataFrame operators (dedup, sets, numbering, graph
  patterns, subclass closure, batched lookups, sketches).
* ``sources``   -- table readers, file sinks and topic sources/sinks.
* ``streaming`` -- Structured Streaming jobs (count windows, landing, ingestion).
* ``plans``     -- the named jobs, each taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
