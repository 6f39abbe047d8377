"""ratecraft: time-series econometrics over keyed panels on Apache Spark.

Raw rate-change feeds and statistical releases become validated,
calendar-aligned quarterly panels; lags, differences and regime flags are
derived with windows; and descriptive statistics, correlations, regressions
with robust errors, residual diagnostics and unit-root tests run for every
key at once as Spark aggregates, windows and joins.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

# Python functions that run on executors (the per-key matrix solves) are
# shipped with their closures, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__version__ = "0.1.0"
