"""Training-corpus operators: mixing, scoring, deduplication, filtering, extraction and packing.

Each module holds one operator over plain data frames; ``queries`` applies them to a folder of
tables.  Nothing else in the library imports this package.
"""
