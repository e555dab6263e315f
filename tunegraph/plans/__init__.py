"""The named jobs.  Each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with declared schemas and returns its result as a DataFrame."""
