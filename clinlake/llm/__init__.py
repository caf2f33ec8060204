"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or pages);
:mod:`clinlake.llm.queries` applies them to a folder of tables.  Work inside
tasks is numpy over Arrow batches; Spark partitions, shuffles and joins it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel by value, so workers need no installed library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
