"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Unless documented otherwise, operators read a ``text`` column and, if they need a key, an integer
``doc_id``. Operators that add columns preserve all rows and all other columns, and overwrite any
input column with the same name as an output column.
"""
