"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
applies every operator to the ``documents`` table of a data folder.
"""
