"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames and keeps no
state between runs: exact and near-duplicate removal, quality, toxicity and
language scoring, benchmark decontamination, web archives, token files and
sampled subword segmentation. ``jobs`` applies them to delivered tables.
"""
