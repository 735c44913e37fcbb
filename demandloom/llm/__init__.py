"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage. Its executor-side code is pickled by value
with the tasks that use it, so executors need the third-party dependencies but not this library.

Document operators read the columns ``doc_id`` (integer) and ``text``. Wherever an operator keeps
the first of several documents, they are ordered by ``doc_id`` ascending with nulls last.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
