"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames of documents, web pages or
conversations. :mod:`callmeter.llm.queries` applies the operators to a folder
of tables.
"""
