"""survrate: survey salary analytics and rating prediction on Spark DataFrames.

The package is a library of DataFrame -> DataFrame functions:

* ``survrate.functions`` -- column expressions (salary cleaning, legacy casts,
  rounding, clamping, report formatting).
* ``survrate.sources`` -- table readers, text-line parsers and text-report sinks.
* ``survrate.operators`` -- the data work: survey counts and statistics,
  partition layouts, rating pruning, cohorts, means, item similarity, item-based
  collaborative filtering, ALS and evaluation.
* ``survrate.plans`` -- end-to-end jobs that read tables from a folder and
  compose the operators.
* ``survrate.streaming`` -- Structured Streaming jobs with checkpointed,
  restartable outputs.
* ``survrate.storage`` -- where jobs write: below the session's
  ``spark.checkpoint.dir``.

``python -m survrate --list`` lists the jobs; ``python -m survrate JOB FOLDER``
runs one.

Nothing in the library changes session settings; every expression is safe
under ANSI mode.
"""

__version__ = "0.1.0"
