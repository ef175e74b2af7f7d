"""Operators that prepare text corpora for language-model training.

``language``        language identification with hyperdimensional profiles
``bpe``             byte-pair encoding and decoding by dynamic programming
``winnowing``       document fingerprints
``simhash``         groups of documents with nearly equal fingerprints
``url_rules``       allow and block verdicts that follow redirects
``substrings``      repeated word passages around shared anchors
``lines``           near-duplicate lines by an exact set-similarity join
``benchmarks``      benchmark passages found by shared runs of words
``surrogates``      personal data replaced by consistent stand-ins
``byte_runs``       repeated byte strings by run-length indexes
``ranked_search``   best documents for a text's terms, by bit-sliced signatures
``quality_rules``   documents unlike others of their language and source, by quantile sketches
``vector_codes``    short codes for vectors by equal-average search

``queries`` applies each of them to a folder of tables.
"""
