"""The pipelines: source preparation, harmonisation, monthly statistics and distributions.

Each pipeline takes DataFrames and returns a DataFrame. Reading and writing
stay outside, so the same plan runs on test rows, on parquet tables, or on
a stream's micro-batches.
"""
