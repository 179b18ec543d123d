"""Operators that prepare text for language-model training.

They take a ``documents`` frame (doc_id, text and any further columns). Each module states what
its operator returns for null, empty, repeated and very long texts.
"""
