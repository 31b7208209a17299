"""Operators that turn a text corpus and its embeddings into training data for language models.

Nothing else in the library imports this package. Its operators follow these conventions:

- Null text is treated as an empty string, and text is processed in full regardless of length.
- Operators that add columns preserve all rows, including duplicates, and all other columns. An
  input column with the same name as an added column is overwritten.
- Results are independent of row order and partitioning.
- Lineage is truncated by writing tables to ``spark.checkpoint.dir``, so state survives executor
  loss.
"""
