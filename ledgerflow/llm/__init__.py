"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on a table of documents with the columns
``doc_id`` and ``text``; further columns are ignored and may have any name.
Null text counts as empty text everywhere.  ``ledgerflow.llm.queries`` has
ready-made jobs of ``(spark, folder)`` with production settings.
"""
