"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and
a job that applies it to the tables under a root folder.  Nothing outside
this subpackage imports it.
"""
