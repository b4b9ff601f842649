"""Operators that prepare web text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
corpus tables. Nothing outside this subpackage depends on it.
"""
