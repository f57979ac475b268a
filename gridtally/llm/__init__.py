"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
the tasks, so executors need only NumPy, pandas, PyArrow, `tokenizers` and `pyahocorasick`.
"""

from gridtally.session import register_pickle_by_value

register_pickle_by_value(__name__)
