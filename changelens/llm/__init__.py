"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Ship this package's code with the functions that tasks run, so that Python workers need no
# installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
