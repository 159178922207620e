"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames: near-duplicate search,
benchmark decontamination, host reputation, quality and toxicity scores,
source mixing, web archives, document fingerprints, reply threads and
language identification. ``jobs`` applies them to the tables of a folder.
"""
