"""Operators that prepare large text collections for language-model training.

Each module holds one operator with a general interface over DataFrames; ``queries`` applies them to the
tables of a data folder. Nothing else in the package imports this one.
"""
