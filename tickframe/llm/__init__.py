"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id, text, lang,
source, n_chars``) or of embeddings; :mod:`tickframe.llm.queries` applies them
to whole tables.
"""
