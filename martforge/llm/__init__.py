"""Operators that turn a raw text corpus into training data for language models.

Every operator takes a DataFrame with an id column and a text column and returns a
DataFrame; other columns, whatever their names, are ignored or passed through. A null
text counts as an empty one unless an operator says otherwise.
"""
