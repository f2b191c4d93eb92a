"""Operators for preparing text corpora: sharding, archives, near-duplicate removal,
quality and language classifiers, language-model scores, decontamination, tokenizing.

Each module holds one operator with a general interface and the job that applies it to
a folder of tables (`<root>/documents.parquet` and its companions).
"""
