"""Text corpus preprocessing for LLM training. Nothing else in clickgauge depends on this package.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. They
return one row per input row, so empty input gives empty output and duplicate rows are preserved.
Null text is treated as an empty string. When an operator passes other columns through, its output
columns overwrite any input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
