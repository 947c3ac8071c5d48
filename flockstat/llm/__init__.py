"""Operators for preparing language-model training data from tables of texts.

Each module holds one operator as a function on DataFrames plus the job that
applies it to the tables of a folder.  ``common`` has what several of them share
and ``components`` the distributed union-find.
"""
