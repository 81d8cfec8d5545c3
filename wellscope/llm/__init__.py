"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame that
keeps its own parameters. ``jobs`` applies them to whole tables of a data folder.
"""
