"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of a data folder. Nothing outside this
package depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the workers by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
