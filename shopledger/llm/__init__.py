"""Operations for preparing text corpora as language-model training data.

Each module holds one operator over DataFrames.  ``jobs`` applies them to the
tables of a data folder.  Nothing outside this package depends on it.
"""
