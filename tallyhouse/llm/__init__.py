"""Text preparation for LLM training: extraction, filtering, deduplication and mixing.

Operators take a DataFrame with a ``text`` column (``url`` and ``html`` for pages), and ``doc_id``
where documents are compared. Unless documented otherwise, they return one row per input row,
including duplicates, with result columns added. A result column replaces an input column of the
same name, all other columns pass through, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
