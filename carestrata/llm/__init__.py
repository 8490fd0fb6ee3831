"""Prepare text corpora for language-model training: filter, deduplicate, mix and tokenize.

Nothing else in the library imports this package. See ``README.md`` in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
