"""Operators that prepare web text for language-model training.

Each module holds one operator with a general interface over DataFrames, and
the job that applies it to the tables of a folder.  Text is read as UTF-8
bytes, a null text counts as empty, and every operator selects the columns it
needs, so further columns of its input never clash with its own.
"""
