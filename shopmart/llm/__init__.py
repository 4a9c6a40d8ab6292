"""LLM data preparation: filtering, extraction, deduplication, tokenization and sequence packing.

All operators handle edge cases the same way:

* Null text is treated as empty, and texts are processed in full regardless of length.
* Empty input produces an empty result with the usual schema.
* Row-wise operators return one output row per input row, regardless of its id.
* Operators that compare rows use the id as the key. They drop rows with a null id and
  deduplicate the rest by id (see :func:`shopmart.llm.corpus.deduplicate_by_id`).
* Other columns are never read. Output columns replace pass-through columns of the same name.
"""
