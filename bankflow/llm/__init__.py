"""Preparing text corpora for language models: token stores, near duplicates, packing,
page text, fingerprints, token counts, language, vector search and codes, source mixing,
importance resampling, toxicity and BPE round trips.

Every operator takes and returns DataFrames and works on tables whose text
column may be null, empty or very long.
"""
