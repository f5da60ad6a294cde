"""Prepare text corpora for training language models.

A document table has ``doc_id`` and ``text``. Operators select only the columns they need, so extra
input columns never collide with internal ones. Spans are half-open, ``[start, end)``, and use
UTF-8 byte offsets unless the operator documents otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
