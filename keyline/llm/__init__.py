"""Preparing text and embedding tables for language-model training.

Every module holds one operator over DataFrames and a ``*_query(spark,
folder)`` function that applies it to the whole ``documents`` or
``embeddings`` table of a folder.
"""
