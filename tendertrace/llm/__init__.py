"""Prepare a text corpus for training language models.

The operators take DataFrames with ``doc_id`` and ``text`` (web pages: ``page_id``, ``url`` and ``html``).
They share the following guarantees, in addition to those in their own docstrings:

* Extra columns never affect a result, regardless of their names. Operators that score or classify documents
  return their own schema; those that filter documents preserve the input columns.
* Texts are never truncated. A null text is treated as empty, and a null id is treated as a regular id.
* An empty input produces an empty result with the usual schema.
* Results are independent of row order and partitioning, so task retries are deterministic.

Nothing outside this subpackage imports it.
"""
