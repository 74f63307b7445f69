"""Named queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame."""
