"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface. ``queries``
applies them to a folder of tables and returns compact results by document.
"""
