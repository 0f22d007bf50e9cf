"""Jobs over a folder of raw tables; each takes ``(spark, base_dir)`` and returns a DataFrame."""
