"""A retail banking data warehouse on Spark: from raw text files to a tested star schema."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's Python helpers by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
