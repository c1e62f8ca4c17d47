"""Preparation of language-model training data: scoring, filtering, dedup, archives, tokens, search.

Functions of this package that run in Python workers travel with the job by
value, so workers need numpy, pyarrow and the tokenizer libraries but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
