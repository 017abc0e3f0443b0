"""Preparation of text corpora for language-model training.

Each module holds one operation as functions over DataFrames, and the query that
applies it to the stored tables. Nothing outside this subpackage imports it.
"""
