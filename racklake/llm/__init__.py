"""Text corpus preprocessing for language model training.

Each module provides one DataFrame operator and ends with a ``(spark, data_dir)`` entry point that
runs it on the tables in a data directory. Nothing else in the library depends on this package.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns and handle edge
cases as follows:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, including duplicate rows and rows with a null id.
- Other columns are never read, regardless of their names. Columns added by an operator overwrite
  input columns of the same name.
- Empty input produces empty output.
"""
