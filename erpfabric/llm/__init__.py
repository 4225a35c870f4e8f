"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface over DataFrames; ``jobs`` binds
them to a folder of landed tables. Functions that run in Python workers live in these
modules, so the package must be importable on the executors (``--py-files`` or an
installed copy).
"""
