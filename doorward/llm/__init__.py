"""Text corpus preprocessing for language model training.

Documents are rows with an integer `doc_id` and a `text` column; some operators also read `lang` and `source`.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
