"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation over a table of documents (``doc_id``,
``text``, ``source``, ``lang``, ...):

* ``contamination``    -- documents that contain evaluation texts.
* ``credentials``      -- passwords, access keys and other secrets in text.
* ``repeated_text``    -- passages that occur earlier in the corpus.
* ``source_quality``   -- quality rules judged per document and per source.
* ``similar_documents``-- near copies, grouped by shared word shingles.
* ``toxicity``         -- a character n-gram classifier for toxic text.
* ``similar_lines``    -- lines that repeat or nearly repeat earlier ones.
* ``packing``          -- token sequences of fixed length with little padding.
* ``url_lists``        -- captures judged by the list entries of their time.
* ``token_totals``     -- token counts kept up to date by signed changes.

``jobs`` runs each of them over a folder of tables.
"""
