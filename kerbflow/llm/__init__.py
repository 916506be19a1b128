"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A document is identified by its id and text together. A null id is valid and ranks last when breaking ties.
  Rows with the same id but different text are separate documents; exact duplicate rows get identical results.
- Other columns never affect a result. Filters pass them through unchanged, reports omit them, and an
  operator that adds a column overwrites any existing column of the same name.
- Empty input produces an empty result with the usual schema.
"""
