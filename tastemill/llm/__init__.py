"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame of documents (doc_id, text, lang, source) and select only the columns they
need, so extra columns never cause name conflicts. Unless documented otherwise, null text is treated as
empty, null in any other column is a distinct value, and empty input produces an empty result.
The recommender does not depend on this package.
"""
