"""Load, clean, validate and report on multi-tenant CRM sales leads with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so that executors only need the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
