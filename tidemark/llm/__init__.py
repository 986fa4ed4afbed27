"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. Its operators share three conventions:

- Null text is treated as an empty string.
- Row-level operators preserve all input rows, including duplicates, and all input columns. Result
  columns are added, replacing any input columns with the same name.
- Models are fitted on samples of configurable size, then applied to all rows in full.
"""
