"""Text corpus preparation for language model training: filter, deduplicate, mix and tokenise.

Document operators take a DataFrame with `doc_id` and `text` columns and follow the same contract:

- Each input row produces one output row, so empty input produces empty output.
- All input columns pass through, except those whose names collide with the operator's output columns.
- Null text is treated as empty, and long text is never truncated.
- Ids may be null or duplicated. When selecting the smallest id, nulls sort last.
"""
