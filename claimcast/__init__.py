"""Monthly insurance claim count forecasting and supporting data pipelines, built on PySpark."""

import sys

from pyspark import cloudpickle

from claimcast.config import ForecastConfig
from claimcast.operators.runs import request_runs
from claimcast.options import Options
from claimcast.plans.forecast import Forecast
from claimcast.plans.job import ForecastJob
from claimcast.session import build_session
from claimcast.sources.warehouse import Warehouse

__all__ = [
    "Forecast",
    "ForecastConfig",
    "ForecastJob",
    "Options",
    "Warehouse",
    "build_session",
    "request_runs",
]

# Serialize the few functions that run in Python workers by value, so executors need NumPy and
# pandas installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
