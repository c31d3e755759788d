"""Operators that turn a corpus of documents into training data for a language model.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and long text is never truncated;
- rows with the same ID and text are the same document, and each gets the same result;
- other columns pass through, unless an output column of the same name overwrites them;
- an empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
