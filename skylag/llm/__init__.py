"""Preparation of text corpora for training language models.

Scores, deduplicates, decontaminates, tokenizes and packs a ``documents``
table (``doc_id``, ``text`` and any further columns).  Nothing else in the
library depends on this subpackage.
"""
