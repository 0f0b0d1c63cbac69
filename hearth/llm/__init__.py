"""Operators for preparing large text corpora: identification, cleaning, deduplication,
decontamination, scoring, mixing and sharding of documents."""
