"""Operators for preparing training text: deduplication, filtering, classifiers, mixing and packing.

Every operator takes a DataFrame of documents and the names of its columns, and
returns a new DataFrame. ``jobs`` binds them to the tables of a data folder.
"""
