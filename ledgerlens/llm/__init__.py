"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any further columns); ``jobs`` applies them to a folder of tables.
"""
