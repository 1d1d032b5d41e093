"""Corpus preparation for language-model training: filtering, deduplication, mixing, tokenisation.

Operators accept any DataFrame with the required columns, usually ``doc_id`` and ``text``.
Other columns pass through, but an output column replaces an input column with the same name.
Nothing else in the library depends on this package.
"""
