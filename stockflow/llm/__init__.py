"""Operators that turn a web crawl into training data for language models.

Each operator is a module of DataFrame transformations; ``queries`` applies them to the tables in a
data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
