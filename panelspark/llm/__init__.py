"""Operators that turn a raw text corpus into training data.

Each module holds one operator over plain DataFrames (``documents``: doc_id,
text, source; ``pages``: page_id, html; ``embeddings``: vec_id, embedding);
``jobs`` applies them to the tables of a data folder.
"""
