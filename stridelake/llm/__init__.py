"""Prepare a corpus of documents for training a language model: filter, deduplicate, search, count and pack it.

Except for the embedding and web page operators, every operator takes a DataFrame with an integer ``doc_id`` and a
``text`` column, and handles edge cases the same way:

- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the one with the lexicographically greatest text.
- Null text is treated as empty. Texts are loaded whole, so a task needs memory for several times the longest one.
- Extra columns are ignored regardless of name, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
