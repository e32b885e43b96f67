"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and, at its end, the ready-made
query that applies it to the tables of a data folder.
"""
