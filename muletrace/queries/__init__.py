"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs write their tables under the directory set by ``spark.muletrace.outputDir``. On the next run, batch jobs
overwrite them and streaming jobs resume from them. If it is unset, tables last only as long as the
application. To use other rules, call ``muletrace.plans`` and ``muletrace.streaming`` as these functions do.
"""
