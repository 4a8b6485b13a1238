"""Named queries and jobs.  Each query is a function of ``(spark, data_dir)``
that reads the delivered tables under ``data_dir`` and returns a DataFrame."""
