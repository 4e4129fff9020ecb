"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents (``doc_id``, ``text`` and in some cases ``source``) or web pages
(``page_id``, ``url``, ``html``). Annotating operators preserve all input rows and columns. An input column with the
same name as an output column is overwritten; no other name collisions can occur. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run in tasks by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
