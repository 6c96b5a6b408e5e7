"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` holds the reports
that apply them to a folder of tables."""
