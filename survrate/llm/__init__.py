"""Operations on a text corpus that prepare training data for language models.

Each module holds one operation as a function from DataFrames to DataFrames:
quality rules, mixing, token counts, web archives, benchmark decontamination,
sharding, near-duplicates, toxicity, compression-based quality, repeated
passages, spelling variants, exact duplicates and the overlap of filters.  ``queries`` applies each of them to the tables of a folder.
"""
