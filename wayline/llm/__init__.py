"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and
beside it the job that applies the operator to a folder of tables.  Nothing
outside this package imports it.
"""
