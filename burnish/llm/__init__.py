"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- An operator that returns its input preserves all rows, including duplicates, and all columns. An
  existing column with the same name as an output column is overwritten.
- Empty input produces an empty DataFrame with the same columns.
"""
