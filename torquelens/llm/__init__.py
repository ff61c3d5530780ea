"""Operators that prepare text for training language models.

Each module holds one operator working on DataFrames; ``queries`` applies them
to the tables of a data folder.
"""
