"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators that evaluate or transform documents expect ``doc_id`` and ``text`` columns and follow these conventions:

* All input rows and columns are preserved. Output columns are added, overwriting any columns with the same name.
* A word is a sequence of characters other than ASCII whitespace, unless the operator documents otherwise.
* Rows with the same ID and text are treated as one document and get the same result. Where order matters, documents
  are sorted by ascending ID, nulls first. Distinct texts sharing an ID have an arbitrary but deterministic order.
"""
