"""Operators that turn a large text corpus into training data.

Quality scoring, near-duplicate and repeated-passage removal, benchmark
decontamination, tokenization to files, packing, sharding, web archives and
vector search.  Every module holds one operator; ``jobs`` applies each to a
folder of tables.  Nothing else in the library imports this subpackage.
"""
