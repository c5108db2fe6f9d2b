"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Reporting operators ignore all other input columns. Operators that add columns overwrite existing
  columns of the same name, and filters return the matching rows unchanged.
- Empty input produces an empty DataFrame with the usual output schema.
- Data that is read more than once is materialized under ``spark.checkpoint.dir``, and all
  randomness is hash-based, so executor loss does not affect results.

Nothing else in the library imports this package.
"""
