"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of texts; ``queries`` applies
them to the ``documents`` table of a folder. The task-side code of the whole
subpackage travels with each job, so executors need the third-party
libraries but not this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
