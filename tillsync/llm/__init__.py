"""Preparation of text for language-model training, as Spark jobs.

Each module holds one operation on a table of documents (``doc_id``,
``text`` and any further columns), pages or conversations:

* ``quality``          rejection rules with a guaranteed false-rejection rate
* ``lines``            removal of lines that recur across documents
* ``jaccard``          groups of documents with nearly the same word shingles
* ``decontamination``  passages shared with benchmark items
* ``packing``          token sequences of a fixed length
* ``passages``         near-duplicate passages inside documents
* ``archives``         WARC records: writing, reading, reassembly
* ``sharding``         shards of equal bytes along the metadata
* ``chat``             training text of conversations with a loss mask
* ``secrets``          credentials found by a trained classifier
* ``spelling``         words with the usual form they are misspelt from
* ``interactions``     what filters remove alone, together and in any order
* ``licenses``         licence notices, misspelt ones too

``jobs`` runs them over a folder of tables.
"""
