"""Operators for preparing text corpora to train language models.

Each module holds one operator as DataFrame-in, DataFrame-out functions with their
own parameters; ``jobs`` applies them to whole tables of a folder.
"""
