"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* rows with the same ``doc_id`` are treated as duplicates of one document, and each gets that document's result;
* empty input produces an empty result with the usual schema;
* extra columns never affect the result, regardless of their names. Reports omit them, and functions that return
  documents pass them through unchanged.
"""
