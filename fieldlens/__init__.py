"""fieldlens: target-aware column profiles on Spark.

The main entry points:

* ``profile`` - the eleven statistics of numeric columns against a target,
  optionally per group (``fieldlens.operators.profile``);
* ``index_labels`` - label dictionaries applied as double indexes
  (``fieldlens.operators.indexing``);
* ``attach_profile`` / ``read_profile`` - profiles in column metadata
  (``fieldlens.operators.annotate``);
* ``ColumnProfiler`` - the Spark ML estimator (``fieldlens.ml``);
* ready-made jobs over the weather report tables in ``fieldlens.plans`` and
  streaming jobs in ``fieldlens.streaming``.
"""

from fieldlens.operators.annotate import attach_profile, read_profile
from fieldlens.operators.indexing import index_labels
from fieldlens.operators.profile import STATISTICS, profile

__all__ = ["STATISTICS", "attach_profile", "index_labels", "profile", "read_profile"]
