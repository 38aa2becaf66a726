"""Operators that prepare web-scale text for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the tables of a folder.
Nothing else in the package depends on this subpackage.
"""
