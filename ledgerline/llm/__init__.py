"""Preparing text corpora and embeddings for language-model training.

Every operator takes a DataFrame and returns one, spreads its work over the
cluster and runs on any table that has the columns it names; other columns
pass through or stay untouched.  ``queries`` applies each operator to the
``documents``, ``embeddings`` and ``conversations`` tables of one folder.
"""
