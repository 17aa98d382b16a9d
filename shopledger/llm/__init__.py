"""Preparation of text corpora for training language models, as Spark jobs.

Nothing else in the library imports this package.
"""
