"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- a *word* is a run of characters other than ASCII whitespace, and a null text has no words;
- each text is processed whole, so a task's memory use is proportional to its longest text;
- the *corpus order* is by ``doc_id``, nulls last, and then by ``digest``, a hash of the text;
- rows with the same id and text count as one document, and all receive that document's result;
- other columns pass through unchanged, except that a result column replaces one of the same name;
- empty input produces empty output.

Words, lines and texts are compared by 64-bit hashes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
