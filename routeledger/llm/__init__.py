"""Text preprocessing for LLM training: filtering, deduplication, cleaning and packing.

Each operator is a module that accepts any DataFrame with the required columns. `jobs` applies them
to the tables in an input directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
