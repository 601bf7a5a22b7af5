"""Operators for preparing language-model training text at scale, as Spark jobs over document tables.

Every operator takes and returns DataFrames and keeps its own general parameters;
``queries`` applies each one to the tables of a folder with production settings.
"""
