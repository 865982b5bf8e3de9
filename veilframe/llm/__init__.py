"""Text corpus preparation for language-model training.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless its docstring
says otherwise, edge cases are handled as follows:

- Null text is treated as empty. Text is never truncated.
- "Earlier" means a smaller `doc_id`. Null IDs sort last, and different texts with the same ID are
  ordered by a checksum of the text.
- Rows with the same ID and text are duplicates of one document. Each row gets that document's result.
- Empty input returns an empty result with the usual schema.
- Extra columns may have any name. Reports omit them, and filters pass them through unchanged.
"""
