"""Jobs of ``(spark, data_dir, ...)``: read the tables, compose operators, return a DataFrame."""
