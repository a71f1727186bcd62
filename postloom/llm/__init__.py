"""Operators that turn a corpus of documents into training data for language models.

They take a DataFrame with `doc_id` and `text`. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- Every input row gets a result, including duplicate rows and those with a null or duplicate `doc_id`.
- Other columns are ignored, whatever their names. Filtering operators pass them through unchanged.
- Empty input produces an empty result.

The rest of the library doesn't depend on this package.
"""
