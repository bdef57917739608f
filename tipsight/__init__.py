"""Features, models and forecasts of tipping on grocery orders, built on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from tipsight.errors import CheckFailed, InputError, NotEnoughData
from tipsight.session import build_session
from tipsight.sources.inputs import Inputs

__all__ = ["CheckFailed", "InputError", "Inputs", "NotEnoughData", "build_session"]

# Pickle the functions that tasks call by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
