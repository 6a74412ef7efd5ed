"""Jobs that read the experiment's tables, compose operators, write output files and return a DataFrame.

Batch jobs share the signature `job(spark, data_dir, out_dir=None, settings=DEFAULTS)`. Modules
ending in `_sql` contain DuckDB reference queries used to validate the corresponding jobs.
"""
