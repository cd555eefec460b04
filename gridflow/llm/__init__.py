"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with the columns ``doc_id`` (an integer) and ``text``. Nothing else in the library
depends on this package.
"""

from gridflow.execution import register_module_by_value

register_module_by_value(__name__)
