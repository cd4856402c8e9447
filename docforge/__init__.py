"""docforge: turn relational tables into search-ready documents with Spark, and publish them safely.

The package is a set of ``DataFrame -> DataFrame`` operators (``docforge.operators``), column
helpers (``docforge.functions``), readers (``docforge.sources``), writers and a versioned
publisher (``docforge.sinks``), streaming jobs (``docforge.streaming``) and the ready-made
document jobs built from them (``docforge.plans``).
"""

__version__ = "0.1.0"
