"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and
any other columns): quality rules, toxicity and quality scores, secret and personal
data scans, removal of benchmark passages, near-duplicate groups, source mixing,
token files and token counts. ``jobs`` applies them to the tables of a data folder.
"""
