"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies them to the tables of a folder.  Nothing outside this
package imports it.

Functions that run in Python workers are sent with their code, so executors
need the libraries they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
