"""Text preprocessing for language model training: filtering, deduplication, scanning and mixing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns are
ignored or passed through regardless of their names, and empty input produces an empty result.
"""
