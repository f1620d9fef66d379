"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Analysis operators return the id with their results and ignore all other columns. Cleaning operators
return documents with exactly the input columns, regardless of their names.
"""
