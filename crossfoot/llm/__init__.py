"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame of documents and handle edge cases consistently:

- Each row is a document, even if rows are duplicated or ``doc_id`` is null or not unique.
- A null ``text`` is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns pass through. An input column with the same name as an output column is overwritten.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
