"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the ``documents``, ``embeddings``, ``pages`` and
``benchmark`` tables of a data directory.
"""
