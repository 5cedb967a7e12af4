"""The jobs.  Each ``*_job(spark, data_dir, ...)`` reads the input tables under
``data_dir`` and returns its result as a DataFrame; the DataFrame-level functions
beside them hold the logic and can be fed any DataFrames with the same columns."""
