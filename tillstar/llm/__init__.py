"""Text preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame with a ``text`` column and, unless documented otherwise, return every input row
with their output columns appended. All operators follow these rules:

- Null text is treated as an empty string, and texts are always processed in full.
- Duplicate rows and rows with null or duplicate ids are processed normally, each with its own result.
- Other columns pass through. An output column replaces any input column with the same name.
- Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
