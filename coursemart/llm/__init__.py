"""Text corpus preparation for language-model training: filtering, deduplication, scoring and tokenisation.

The operators take documents as a DataFrame with `doc_id` and `text`. Nothing else in the library imports them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
