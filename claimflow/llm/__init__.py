"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``, ``source``,
...); ``queries`` applies them to the tables of a folder.
"""
