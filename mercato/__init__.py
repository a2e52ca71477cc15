"""mercato: retail analytics on Apache Spark.

Basket mining and cross-sell reports, sales KPIs, price comparison between
shops by embedding similarity, catalog cleaning and data-quality profiles,
recommendations and a repeat-buyer model. Every operator is a DataFrame or
Column function, so the work stays in Spark's optimizer and executors.
"""

__version__ = "0.1.0"

import sys as _sys


def _ship_with_closures() -> None:
    """Let Python UDF closures carry this package's code to executors.

    Functions of the package used inside ``mapInPandas`` are pickled by value,
    so executors need not have the package installed.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_with_closures()
