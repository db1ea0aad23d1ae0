"""Jobs that prepare text documents for language-model training.

Every job works on a ``documents`` DataFrame with at least ``doc_id`` and
``text``; each module holds one operator and the query that applies it to a
folder's ``documents`` table.
"""
