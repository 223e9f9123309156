"""Operators that prepare text for training language models: filter, deduplicate, redact and pack.

Unless noted otherwise, documents are rows with an integer ``doc_id`` and a ``text`` column.
Cross-document operators scan their input more than once, so it must be a stored table or another
deterministic DataFrame. They write intermediate results under ``spark.checkpoint.dir`` so that
the results survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
