"""Text corpus preprocessing for language model training. The rest of the library does not depend on this package.

``html_text``     layout-aware extraction of visible text from HTML
``licenses``      licence detection using ordered signature rules
``pseudonyms``    format-preserving pseudonymization of personal numbers, dates and addresses
``quality``       text quality scoring with a sparse rule ensemble
``toxicity``      toxicity scoring with averaged subword embeddings
``repetitions``   detection and collapsing of consecutively repeated word sequences
``exact_copies``  stateful streaming detection of exact duplicates
``near_copies``   near-duplicate clustering by SimHash fingerprint
``mixing``        document resampling to match each source's target share
``packing``       packing of tokens into sequences of near-equal length
``sharding``      weighted sharding with minimal reassignment when a shard is added
``manifests``     dataset Merkle roots and per-row inclusion proofs
``neighbours``    approximate nearest neighbour search over embeddings
``queries``       entry points that run each of these on a directory of Parquet tables
"""
