"""Operators for preparing language-model training data: token counts, decontamination,
near-duplicate removal, language-model scores, tokenisation, quality scores, packed token
files, vector search, sharding and preference formatting."""
