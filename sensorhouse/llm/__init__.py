"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text``. Its ``keep`` argument lists the input columns
to pass through to the output; all others are ignored, and a result column replaces a passthrough
column of the same name. Null text is treated as empty, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
