"""Validate, profile and grade laboratory samples with random forests on Apache Spark."""

import sys

from pyspark import cloudpickle

from gradewood.forest import Forest, ForestParams
from gradewood.schema import WINE, SampleSchema

__all__ = ["WINE", "Forest", "ForestParams", "SampleSchema"]

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
