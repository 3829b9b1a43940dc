"""Operations for preparing language-model training text.

Every module holds one operation on DataFrames; ``queries`` applies them to the
tables of a data folder.
"""
