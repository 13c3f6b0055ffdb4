"""Operators for preparing text corpora to train language models.

Each module holds one operator with its general interface and the report that
applies it to a folder of tables.
"""
