"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames of documents or web pages;
``queries`` applies them to the tables of a folder.
"""
