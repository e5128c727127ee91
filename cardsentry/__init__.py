"""cardsentry: incremental card-transaction warehouse loading and fraud detection on Spark.

The package turns daily feed deliveries (transaction files, terminal workbooks and
passport-blacklist workbooks) into a keyed transaction fact, an insert-only blacklist
fact and a current-state terminal dimension, and evaluates four fraud rules over the
whole history into a cumulative report.  Everything is expressed with the DataFrame
and Structured Streaming APIs so that Catalyst plans the work and it scales out.

Sub-packages:

* ``functions``  column expressions (amount and time parsing, text clean-up, names)
* ``sources``    readers for delivery listings, feed lines, raw files and master data
* ``operators``  merges, key checks, validation, per-card sequences, rules
* ``plans``      the warehouse, the daily batch run, analytics and the query jobs
* ``streaming``  micro-batch ingestion and alerting over arriving deliveries
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
