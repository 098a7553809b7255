"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with ``doc_id`` and ``text``, plus ``lang`` and ``source`` if they group
by those columns. Unless documented otherwise:

- null text is treated as an empty string, and texts are never truncated;
- every input row gets its own result, including duplicate rows and rows with a null ``doc_id``;
- empty input produces an empty result with the usual schema;
- other columns are never read, regardless of name. Reports omit them, and filters pass them through unchanged.
"""
