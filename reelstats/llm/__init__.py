"""Preparing text corpora for training language models.

Each module holds one job on a table of documents: near-duplicate removal,
packing, token counts, secret scans, language identification, fingerprints,
web archives, quality scores, nearest-code search and source mixing.
``queries`` applies each of them to the tables of a folder.

Every job takes DataFrames and returns DataFrames, reads whole texts, and
selects the columns it names, so further columns of the input never clash
with its own.  A null text counts as an empty one unless a job says otherwise.
"""
