"""Prepare text, chats, web pages and embeddings as training data for language models.

README.md in this folder describes the operators. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need NumPy and PyArrow installed but
# not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
