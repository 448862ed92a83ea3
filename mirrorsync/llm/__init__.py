"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (or web pages), as a
function of a DataFrame and parameters.  ``queries`` applies them to the tables
of a folder.  Nothing else in the library imports this package.
"""
