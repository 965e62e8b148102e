"""Preparing text and embedding corpora for training language models.

Each module holds one operator with its own interface; ``queries`` binds them
to the tables of a data folder. Nothing outside this package imports it.
"""
