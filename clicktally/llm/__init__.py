"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents and, unless documented otherwise, return all input rows and
columns with the result columns added. A result column overwrites an input column of the same name;
all other columns are preserved, regardless of their names.

Operators that process text in Python limit the session's Arrow batches to 16 MiB, unless
``spark.sql.execution.arrow.maxBytesPerBatch`` is already set.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
