"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface on DataFrames and the job that runs
it on the ``documents`` or ``pages`` table of a root folder. Nothing else in the library
imports this package.
"""
