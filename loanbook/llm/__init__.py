"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Unless documented
otherwise, they all handle edge cases the same way:

- Each input row produces one output row. Empty input produces empty output with the usual schema.
- Null text is treated as empty, and text is never truncated, regardless of length.
- Rows with the same id and text are treated as one document and all receive its result. Rows that
  share only an id are evaluated on their own text. Null ids are treated as one id that sorts first.
- Other columns pass through unchanged, including nulls, unless an output column overwrites them.
"""
