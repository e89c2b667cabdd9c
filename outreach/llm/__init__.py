"""Prepare text and embeddings for training language models: filter, deduplicate, redact and pack.

Text operators read the `doc_id` and `text` columns; vector operators read `vec_id` and `embedding`.
Filters preserve their input columns. All other operators ignore extra columns, so those columns can
have any name.
"""
