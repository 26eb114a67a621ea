"""Operators that prepare text corpora for language-model training: filtering, deduplication,
decontamination, language and licence labels, sharding and packing."""
