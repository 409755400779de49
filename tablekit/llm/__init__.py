"""Training-data operators: mix, filter, score, match, encode, extract, pack, mask and search text.

Each module holds one operator with a DataFrame-in, DataFrame-out interface.
``queries`` applies them, with production parameters, to the tables of a data
folder.
"""
