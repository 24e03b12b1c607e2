"""Preparing text for language-model training: extraction, deduplication, filtering, search, tokens and packing.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the tables of a data folder.
Rows that repeat an id stand for one document and get the same answer.
"""
