"""Operators that prepare text, vectors and web pages for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder of tables.
"""
