"""Slatemill turns an interaction log and a program catalogue into audited recommendation slates on Spark."""

import sys

from pyspark import cloudpickle

from slatemill.settings import Settings

__all__ = ["Settings"]

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
