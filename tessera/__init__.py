"""tessera: dense integer matrix products and word counts on Spark.

Modules:

* ``functions`` — column expressions: 32-bit wraparound arithmetic, the 48-bit
  LCG, word tokens, matrix text formats, strict integer parsing.
* ``sources`` — stored tables as DataFrames: indexed rows, quantised
  embeddings, product requests, seeded matrices, text files with line
  positions, indexed matrix text.
* ``sinks`` — indexed and dense matrix text, tables, console records.
* ``operators`` — DataFrame-to-DataFrame work: products (broadcast and tiled),
  powers, shape checks, hot-key-safe ranks, count windows, word counts,
  bounded-memory summaries.
* ``plans`` — one function per job over a folder of stored tables, each
  ``(spark, data_dir) -> DataFrame``, plus reference SQL for the exact ones.
* ``streaming`` — Structured Streaming jobs with checkpoints: running counts,
  count-window assembly, product streams, upserted tables, text sinks.

Batch jobs are DataFrame plans; streaming jobs use Structured Streaming with
checkpoints.  Functions that run inside Python workers are pickled by value, so
executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = []
