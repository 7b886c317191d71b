"""Text corpus preprocessing for language model training.

``warc``             write and read web archives
``html_text``        extract the main text from web pages
``language``         identify a document's language, or reject the document
``near_duplicates``  cluster near-duplicate documents
``decontamination``  detect and remove benchmark contamination
``pii``              detect and mask personal data
``likelihood``       score text fluency
``neighbours``       run nearest-neighbour search over embeddings
``hard_negatives``   mine triplets for contrastive training
``whitening``        decorrelate embeddings and scale them to unit variance
``sharding``         split records into equal-sized shards
``packing``          pack fixed-length training sequences
``token_shards``     store compressed token IDs with random access
``queries``          run each of these over a directory of Parquet tables
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks; executors need only its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
