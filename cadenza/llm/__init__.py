"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and, beside it, the
job over a folder of tables that applies it with production parameters.
Python code that runs in tasks is shipped with the job by value, so only the
driver needs the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
