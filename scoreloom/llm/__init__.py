"""Operators that prepare a text corpus for training a language model.

Input documents have an integer `doc_id` column and a `text` column. Null text is treated as empty, and words are
delimited by ASCII whitespace. Text is never truncated, so a task needs memory for one batch or one document, whichever
is larger. Each operator's docstring describes how it handles null IDs, ties and duplicate rows.
"""
