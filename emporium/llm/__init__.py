"""Operators that turn a raw text corpus into training data.

Each module holds one operator with its own parameters and real outputs
(texts, spans, token ids); ``queries`` applies them to whole tables.
"""
