"""Corpus operators for building language-model training data.

Each module holds one operator as plain functions from DataFrames to a DataFrame, with its own
parameters; ``queries`` applies them to the tables of a corpus folder.
"""
