"""Jobs over the observation tables: each takes (spark, data_dir) and returns a DataFrame."""
