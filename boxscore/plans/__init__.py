"""Jobs over a feed folder: each takes (spark, data_dir) and returns a DataFrame."""
