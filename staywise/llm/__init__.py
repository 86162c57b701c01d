"""Operators for preparing text corpora: cleaning, de-duplication, classification and mixing.

Each module holds one operator. A table of documents has the columns ``doc_id``
(integer) and ``text``; every further column passes through untouched, whatever
its name. Models are fitted on the driver from a bounded sample of labelled
rows; everything else runs as Spark jobs over all rows.
"""
