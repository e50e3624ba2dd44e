"""Training-data operators: language identification, near-duplicate and
repeated-passage removal, quality scoring, main-text extraction, source mixing,
token storage, packing, and vector search.

Each module holds one operator with a general interface and the job that runs
it over a folder of tables.  Nothing else in the library imports this package.
"""
