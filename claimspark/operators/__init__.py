"""Operators: each a function from DataFrames (or a table bundle) to a DataFrame."""
