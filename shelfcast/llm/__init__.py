"""Prepare text corpora for language model training: filter, deduplicate, score, mix and shard.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns. A
*word* is a sequence of characters other than space, tab and ASCII line and page breaks. Null text
is treated as empty, text is never truncated, and offsets are in code points with an exclusive end.
Invalid UTF-8 bytes are read as U+FFFD; filters return the retained rows unchanged.
"""
