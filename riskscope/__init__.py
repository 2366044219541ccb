"""riskscope: Spark-native analytics for binary-outcome scores.

The package builds, checks and monitors default-risk and conversion scores on
large tables: profiling, quantile and supervised binning, weight-of-evidence
scorecards, ranking and calibration metrics, drift, score bands and policy
replay.  Every job is a lazy DataFrame plan over the tables it is given; only
small fitted state (bin edges, histograms, coefficients) ever reaches the
Spark driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "modeling"]


def _ship_with_closures() -> None:
    """Pickle this package's functions by value, so pandas UDFs defined here
    run on executors that do not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
