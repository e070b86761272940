"""Operators that prepare text corpora for training language models.

Each module holds one operator working on plain DataFrames; ``queries`` applies
them to a folder of tables with production settings.  Nothing else in the
library imports this package.
"""
