"""Operators that prepare a text corpus for training a language model.

They take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``, ``html``).
Nothing else in the library depends on this package.
"""
