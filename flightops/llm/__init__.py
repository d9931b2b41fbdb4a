"""Operators that prepare a text corpus for training language models.

``sharding``          size-limited sharding with extendible hashing
``url_filter``        URL allowlist and blocklist filtering with a sort-merge range join
``quality``           document quality classification informed by per-site history
``secrets``           credential detection with patterns and character-level Markov models
``neighbours``        nearest-neighbour vector search with a permutation index
``lm_scoring``        text likelihood scoring with context-tree weighting
``repeats``           passage deduplication with prefix-free parsing
``tokenization``      SentencePiece encoding and decoding
``decontamination``   fuzzy matching of benchmark items in documents
``near_duplicates``   near-duplicate clustering with circulant MinHash

Documents have an integer ``doc_id`` and a ``text`` column. Every operator accepts an empty table, reads texts
without truncation, and ignores unknown columns. An output column overwrites an input column of the
same name. Task memory scales with the longest text in the task, not with the corpus size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow and xxhash installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
