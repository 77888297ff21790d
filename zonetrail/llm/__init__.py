"""Turn raw documents into training data for language models: filter, deduplicate, mix and pack them.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and some also read ``source``.
Unless documented otherwise, null text is treated as empty, each input row produces one output row regardless
of its id, other columns are ignored regardless of their names, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
