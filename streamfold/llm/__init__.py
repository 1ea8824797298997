"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and the job that
applies it to the stored tables. Python code in these modules runs in Spark
tasks over Arrow batches. It is shipped with the tasks, so executors need
numpy, pyarrow and the tokenizer libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
