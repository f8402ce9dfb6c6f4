"""Operators that turn a text corpus into training data: filtering, deduplication, tokenization, packing and archiving.

All operators take a table of documents with an integer ``doc_id`` and a ``text``, and handle edge cases consistently:

- Null text is treated as an empty string. Texts are processed in full, regardless of length.
- Rows with a null ``doc_id`` are dropped because they can't be referenced. Nulls in other columns have no effect.
- Other columns are never read, regardless of their names. Operators that return documents pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Each operator documents how these rules affect its result, and how it handles ties and duplicate rows.
"""
