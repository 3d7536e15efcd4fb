"""Parameterised queries over a data folder, and multi-step pipelines.

Each `*_job(spark, data_dir, ...)` loads the tables it needs from `data_dir`
and applies one operator with the given parameters.  Where a query's result
can be stated in plain SQL, the SQL is kept beside the job as a constant so
tests can check the Spark plan against an independent engine.
"""
