"""Spreadsheet-style data preparation and analysis on Spark DataFrames.

Operations are plain functions ``op(df, ...) -> DataFrame`` composed with
``DataFrame.transform``; Catalyst plans them and executors run them.
"""

__version__ = "0.1.0"
