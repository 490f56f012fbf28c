"""Operators that turn a text corpus into training data: deduplicate, filter, label and tokenize.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
returns the same rows with result columns added. All operators follow these rules:

* Null text is treated as empty, and text is never truncated.
* Each input row produces one output row, so duplicate rows produce duplicate results and empty
  input produces empty output.
* Other columns pass through, unless a result column of the same name overwrites them.
"""
