"""The analyses, grouped by subject. Each takes stacked DataFrames and returns a lazy DataFrame."""
