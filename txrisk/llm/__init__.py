"""Text corpus preparation for language model training. See ``README.md`` in this folder for a guide.

``language``         identify the language of documents and their spans
``line_dedup``       deduplicate repeated line sequences, keeping the first occurrence
``simhash``          cluster near-duplicate documents
``embeddings``       cluster near-duplicate vectors
``decontamination``  detect benchmark passages in documents
``quality``          score documents with a classifier trained on labelled data
``conversations``    repair the turn structure of conversations
``hard_negatives``   mine training triplets from labelled vectors
``url_filter``       allow or block pages by host and path rules
``token_counts``     count tokens using a persistent cache
``packing``          pack documents into as few fixed-size sequences as possible
``training_shards``  write token ids as shuffled binary files
``sharding``         assign rows to shards, allowing the shard count to grow
``queries``          run the operators with production settings on a folder of Parquet tables
"""
