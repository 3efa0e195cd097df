"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``; fitted models
return column expressions that apply to any text column. Unless a docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- every input row produces one output row, including duplicates and rows with a null ``doc_id``;
- empty input produces an empty result with the usual schema;
- extra columns never affect the result, regardless of their names.

Nothing else in Tidemark depends on this package.
"""
