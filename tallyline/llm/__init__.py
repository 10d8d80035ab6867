"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents or vectors; ``queries``
applies them to whole table folders.
"""
