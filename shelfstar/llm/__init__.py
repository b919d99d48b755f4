"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a named query of
(spark, folder) that applies it to the whole of its table.
"""
