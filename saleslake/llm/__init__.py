"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any further columns) or of embedding vectors. ``jobs`` applies
them to the tables of a data folder.
"""

import sys

from saleslake.session import ship_by_value

ship_by_value(sys.modules[__name__])
