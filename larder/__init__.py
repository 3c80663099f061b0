"""larder: recipe ingest, full-text search and chat-request assembly on Apache Spark.

The package is a set of DataFrame -> DataFrame and Column -> Column functions:

* ``larder.functions``  column expressions (text analysis, JSON codec, reply formatting)
* ``larder.operators``  relational building blocks (parsing, postings, BM25 search,
  pantry matching, dialog assembly)
* ``larder.sources``    connectors: topic (Kafka or Parquet export), JSON lake,
  search index tables, upstream HTTP service
* ``larder.streaming``  Structured Streaming jobs (continuous ingest, dialog state)
* ``larder.plans``      runnable jobs over a folder of tables, one function per job

Importing the package only registers it for shipping to executors by value (so tasks
do not need it installed there); nothing else runs at import time.
"""

__version__ = "0.1.0"


def _ship_by_value():
    """Ship the package's task functions by value, so executors need not import it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
