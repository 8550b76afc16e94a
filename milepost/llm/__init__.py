"""Operators that turn raw documents into training data for language models.

Unless documented otherwise, ``docs`` is a DataFrame with an integer ``doc_id`` and a string
``text``. Invalid UTF-8 bytes are decoded as U+FFFD, except in ``remove_repeated_phrases``, which
compares words byte for byte. Nothing else in the library imports this subpackage.
"""
