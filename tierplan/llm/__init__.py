"""Operators that prepare text for training language models.

Each module holds one operator: it takes and returns DataFrames and can be used by itself.
:mod:`tierplan.llm.queries` applies each of them to the tables of one data folder.
"""
