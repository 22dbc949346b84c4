"""The analytic queries, as functions from DataFrames to a DataFrame."""
