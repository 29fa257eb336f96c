"""Preparing text corpora for language-model training: language, duplicates, personal data, mixing and tokens.

Each operator takes and returns DataFrames and reads documents with the columns
``doc_id``, ``text``, ``lang`` and ``source`` (any of them may be NULL; further
columns are carried or ignored). ``jobs`` applies each one to the tables of a folder.
"""
