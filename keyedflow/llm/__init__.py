"""Preparation of text corpora for language-model training.

Operators over tables of documents: main-text extraction from HTML, quality
rules, removal of passages repeated across documents, exact and near
de-duplication, toxicity scores, mixing of sources, token files, sequence
packing, shard placement, token counts, periodic runs and ranked search. Each module holds one operator with a general
interface; ``jobs`` applies them to the tables of a folder.
"""
