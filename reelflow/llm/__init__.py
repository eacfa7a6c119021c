"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or embeddings):
a function that takes and returns DataFrames, and a ``*_job(spark,
source_dir)`` entry point that applies it to a landed table.
"""
