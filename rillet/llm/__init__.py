"""Operators for preparing language-model training data.

Each module holds one operator with its own ``DataFrame`` interface;
``queries`` applies them, with production parameters, to the tables of a
folder.  Nothing outside this package imports it.
"""
