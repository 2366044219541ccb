"""Query-level jobs: each takes (spark, data_dir[, parameters]) and returns a lazy DataFrame."""
