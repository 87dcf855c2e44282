"""Text corpus preprocessing for language-model training: filter, deduplicate, mix, tokenize and shard.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, plus ``source`` where required.
Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 as the replacement character;
- a null id or source is treated as a regular value;
- texts are never truncated, regardless of length;
- empty input produces an empty result with the usual schema;
- other columns are passed through, but are overwritten by any output column with the same name.
"""
