"""formscout: find one kind of document across many organisations' websites, on Spark.

From a roster of public bodies ("units"), captured search results and captured web
responses, formscout chooses start URLs, walks the link graph to a bounded depth,
attributes pages and stored documents to units, classifies documents by the text of
their first pages, keeps per-unit counters current in batch or streaming runs,
recovers failed fetches and exports the matches under readable names.

Every step is a function from DataFrames to DataFrames (``formscout.operators``);
``formscout.plans`` wires them into jobs that read a folder of tables, and
``formscout.streaming`` keeps counters current as logs arrive.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Ship this package's task-side functions (``mapInPandas`` bodies) by value, so
    executors need only PySpark, pandas and PyArrow, not an installed copy."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
