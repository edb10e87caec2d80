"""Operators that prepare text corpora for training language models.

Each module holds one operator (``DataFrame -> DataFrame``) and a function of
``(spark, data_dir)`` that applies it to the whole ``documents`` or
``embeddings`` table. Nothing else in the library imports this package.
"""
