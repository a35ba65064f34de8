"""Operators that prepare text for training language models.

Each module holds one operator as plain functions on DataFrames, and a
``run_*`` function that applies it to the tables of one source folder.
"""
