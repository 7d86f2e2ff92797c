"""Operators that turn raw text into training data for language models.

Each module holds one operator; ``queries`` applies them to the tables of a
data folder.  Nothing else in the library depends on this subpackage.
"""
