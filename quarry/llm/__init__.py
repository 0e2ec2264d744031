"""Operators for preparing language-model training data.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with its own
parameters, and a thin job ``(spark, data_dir)`` that applies it to the whole
``documents`` or ``embeddings`` table:

* ``similar_sets``    documents linked by the Jaccard similarity of their word n-grams
* ``packing``         documents packed into fixed-length token sequences
* ``personal_data``   spans of personal data
* ``languages``       language of each text
* ``repeated_lines``  removal of lines found in many documents
* ``mixing``          sources repeated or thinned to target weights
* ``token_files``     token ids in compressed, seekable files
* ``same_text``       exact duplicates
* ``top_vectors``     exact nearest vectors by inner product
* ``ngram_scores``    n-gram language-model scores
* ``piece_counts``    token counts by a SentencePiece vocabulary
* ``vector_codes``    vectors compressed to codebook indexes
* ``target_sampling`` documents drawn towards the wording of a target corpus
"""
