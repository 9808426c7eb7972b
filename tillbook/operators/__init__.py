"""DataFrame operators: each takes source DataFrames and returns a DataFrame."""
