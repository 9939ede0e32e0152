"""Operators that prepare text corpora for training language models.

Nothing else in ``zoneflow`` depends on this package. All operators follow these conventions:

- Null text is treated as empty, and an empty input table produces an empty result.
- Texts are processed in full, regardless of length.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An
  existing column with the same name as an output column is overwritten. Other operators ignore
  columns they do not reference.
"""
