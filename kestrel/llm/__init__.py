"""Preparation of text corpora for language-model training.

Operators work on tables of documents (``doc_id, text, ...``), conversations and
web pages; ``queries`` applies each of them to a whole table of a data folder.
"""
