"""Text corpus preparation for language model training: filter, deduplicate, score, mix and pack.

All operators handle edge cases the same way. Null text is treated as an empty string, long text is
never truncated, and empty input produces empty output. Extra columns never affect the result; when
an operator passes them through, any that share a name with an output column are overwritten.
"""

from pyspark import cloudpickle

import orderlake

# Pickle task code by value, so executors need NumPy and Arrow installed but not this library.
cloudpickle.register_pickle_by_value(orderlake)
