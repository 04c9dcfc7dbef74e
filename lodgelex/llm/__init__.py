"""Corpus preparation for language-model training: filtering, deduplication, mixing and sharding.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Reporting operators
read only the columns they need; operators that return documents pass all other columns through.
"""

from pyspark import cloudpickle

import lodgelex

# Pickle task functions and their helpers by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(lodgelex)
