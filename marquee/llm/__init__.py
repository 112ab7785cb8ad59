"""Preparing text corpora for language-model training.

Each module holds one operator as plain functions over DataFrames, and one
job function of ``(spark, source_dir)`` that applies it to the whole
``documents`` or ``embeddings`` table of a folder. The rest of the library
does not depend on this subpackage.
"""
