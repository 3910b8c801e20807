"""candlewick: market time-series analytics on Spark DataFrames.

The library turns raw vendor export lines of daily (or faster) price bars into
a clean bar table, per-asset technical indicators, multi-asset study panels,
labelled and scaled training windows, and evaluates scored predictions with
classification, calibration, threshold and trading statistics.

Every operator is a ``DataFrame -> DataFrame`` function; whole jobs live in
:mod:`candlewick.plans` and continuous ingestion in :mod:`candlewick.streaming`.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Serialise the library's task functions by value.

    The few pandas-backed steps run Python functions defined in this package;
    shipping them by value lets executors run them without the package being
    installed on every host.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
