"""postscape: turn large tables of social-media posts into labelled, mappable topics on Spark.

The library is a set of DataFrame-in, DataFrame-out operators (``postscape.operators``),
table readers and writers (``postscape.sources``), reusable column expressions
(``postscape.functions``), whole-stage jobs (``postscape.plans``) and streaming
variants of the per-post stages (``postscape.streaming``).
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's task functions by value, so Python workers need no install."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
