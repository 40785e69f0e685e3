"""Operators that prepare web text for training language models.

Each module holds one operator as a function from DataFrame to DataFrame (or to
a column), with its own docstring on nulls, empty and repeated rows.
``queries`` applies them to the tables of a data folder.  Python code runs inside
Spark's Arrow functions, so the executors must be able to import this package.
"""
