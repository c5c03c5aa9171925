"""Operators that prepare a text corpus for LLM training: filtering, deduplication, search and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator reads only the columns it specifies,
so extra input columns never collide with its own. Nothing else in the library depends on this package.
"""
