"""Generic DataFrame operators: list explosion, key filters, unions, checks, graphs and merges.

They take column names and know nothing about films; the catalogue plans compose them.
"""
