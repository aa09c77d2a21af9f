"""Preparing text corpora for language-model training: deduplication, selection, scoring, encoding and search."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
