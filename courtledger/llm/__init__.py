"""Prepare a text corpus for training language models: filter, deduplicate, mix, shard, encode.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other
columns pass through, but are overwritten if they share a name with an operator's output column.
"""
