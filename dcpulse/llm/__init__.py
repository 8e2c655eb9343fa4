"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents, vectors or web
pages; ``jobs`` applies them to the tables of a data folder. Every operator
is a function of DataFrames and reads whole texts.
"""
