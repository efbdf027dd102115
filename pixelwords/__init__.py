"""pixelwords: bag-of-visual-words image classification and retrieval on Spark.

The chain runs as DataFrame jobs:

    image folders -> dense gradient descriptors -> k-means visual vocabulary
      -> CF-IIF weights -> one vector per image -> k nearest neighbours -> vote -> metrics

Every step is a function from DataFrames to a DataFrame (``pixelwords.operators``),
readers and writers live in ``pixelwords.sources``, column expressions and the
NumPy kernels that run inside Arrow batches in ``pixelwords.functions``, whole jobs
over a folder of tables in ``pixelwords.plans`` and stream jobs in
``pixelwords.streaming``.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers may not have this package on their path: ship its functions by
# value inside the closures that Spark sends to them.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__version__ = "0.1.0"
