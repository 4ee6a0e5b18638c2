"""Operators that prepare a text corpus for training language models.

- ``extraction``: article text extraction from web pages
- ``language``: language identification with a model trained on labelled documents
- ``licenses``: detection of licence texts and notices in documents
- ``fingerprints``: compact similarity signatures that are robust to shifted and edited text
- ``minhash``: near-duplicate document clustering
- ``embeddings``: near-duplicate vector clustering
- ``mixing``: token budget allocation across domains, languages and sources
- ``token_counts``: token count estimation without tokenizing
- ``bpe``: byte-pair encoding token ids and their byte sequences
- ``sharding``: deterministic assignment of rows to shards

Every operator processes texts of any length without truncation and returns an empty result for an
empty table. Each documents how it handles nulls, ties, duplicate rows and column name collisions.

Nothing else in the library depends on this subpackage.
"""
