"""Operators for preparing language-model training data.

Each module holds one operator as a function over DataFrames, and the query
that applies it to a folder of tables. Nothing outside this subpackage
imports it.
"""
