"""Operators and a pipeline for preparing text corpora for language-model training.

Every operator takes and returns Spark DataFrames, keeps the caller's other
columns out of its joins, and gives nulls, empty texts, repeated rows and empty
tables a defined result, stated in its docstring.  ``queries`` applies each
operator to a folder of tables.  Nothing else in the library imports this package.
"""
