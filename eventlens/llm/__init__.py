"""Preparing text for language-model training: privacy, quality, de-duplication, packing.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them
to a folder of tables. Documents have the columns ``doc_id`` and ``text``
(others are ignored), words are runs of characters other than ASCII white
space, and a null text counts as an empty one.
"""
