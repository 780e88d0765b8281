"""Operators that turn a corpus of documents into training data for language models.

All operators follow these conventions and document any additional ones:

- A document is a row with an integer id and a text. Both column names are configurable.
- Null text is treated as empty, and text is never truncated.
- Ids may be null or duplicated. Documents are ordered by id, nulls last, and then by a hash of the text.
- Other columns are never read, so their names don't matter. If an operator passes them through, its
  output columns overwrite any with the same name.
- Empty input produces an empty result with the usual schema.
"""
