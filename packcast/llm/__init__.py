"""Operators that turn a web corpus into training data for language models.

They use the library's shared runtime helpers. Nothing else in the library depends on them.
"""
