"""stratum: profiling, clustering and graph-pattern queries as PySpark DataFrame jobs.

Every operator is a plain function from DataFrames (or Columns) to DataFrames,
built from Spark's own expressions so that Catalyst can push filters into the
Parquet scan, prune columns and run the work inside whole-stage code generation.

Subpackages:

- ``stratum.functions``: Column expressions (token grammar, bins, date-times, JSON).
- ``stratum.sources``: declared-schema table readers, raw-line parsers, text writers, generators.
- ``stratum.operators``: statistics, histograms, keys, graph patterns, k-means, sketches.
- ``stratum.plans``: the named queries, each a function of ``(spark, data_root)``.
- ``stratum.streaming``: checkpointed Structured Streaming versions of the loads and aggregates.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers travel with their code, so the workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
