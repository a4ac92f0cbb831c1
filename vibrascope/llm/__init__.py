"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator (a function over DataFrames with its own
parameters) and a ``*_query(spark, folder)`` form that applies it to the stored
``documents``, ``pages`` or ``embeddings`` table of a folder.
"""
