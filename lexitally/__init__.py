"""lexitally: multinomial naive Bayes text classification as Spark DataFrame jobs.

The package trains, applies and evaluates per-class term-count models over
labelled text.  Every step is a DataFrame transformation so that Catalyst can
prune, push down and plan the shuffles; nothing is pulled to the driver except
per-class summaries whose size is bounded by the number of classes.

Sub-packages:

* ``functions``  column expressions: tokenizers, hash buckets, safe ratios.
* ``sources``    readers and writers: tables, corpus folders, count files.
* ``operators``  DataFrame-in, DataFrame-out building blocks of the model.
* ``plans``      complete jobs over a folder of Parquet tables.
* ``streaming``  Structured Streaming versions of the scoring and counting jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# The few Python functions that run inside tasks (gzip decoding, streaming
# state functions) live in this package.  Pickling the package by value ships
# their code with each task, so executors need no installed copy of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
