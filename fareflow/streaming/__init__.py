"""Structured Streaming jobs over landing folders.

Each job reads a folder of landed parquet files with a declared schema, keeps its progress
(and any running state) in a checkpoint folder, and writes through ``foreachBatch`` in a way
that a replayed micro-batch cannot duplicate: facts are anti-joined against what is already
loaded, upserts rewrite whole partitions from the running state, and per-batch outputs
overwrite their own batch partition. A stopped job resumes from its checkpoint.
"""
