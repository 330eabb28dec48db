"""Ready-made jobs: each reads a data folder of Parquet tables and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
defaults the dashboard uses.  SQL constants beside a job state the same
result in plain SQL over the same tables; the test suite checks the job
against them.
"""
