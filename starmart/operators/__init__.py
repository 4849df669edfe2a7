"""DataFrame transformations.

Terminology: *raw* rows are the typed input rows, including duplicates. *Lines* are the deduplicated raw rows.
"""
