"""Operators that turn raw text, pages, vectors and dialogues into training data.

Each module holds one operator with a general interface; ``jobs`` applies them to the stored
tables and ``corpus_pipeline`` chains five of them.
"""
