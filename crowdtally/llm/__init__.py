"""Operators for preparing training text: token files, deduplication, filters, packing, search.

Every operator takes and returns DataFrames. ``*_job(spark, folder)`` functions
read ``documents`` (or ``embeddings``) from a folder and apply one operator to
the whole table.
"""
