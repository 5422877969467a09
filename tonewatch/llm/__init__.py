"""Prepare text, web pages and embeddings as training data for language models.

Every operator takes and returns DataFrames and reads only the specified columns, so other columns
can have any name. :mod:`tonewatch.llm.queries` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
