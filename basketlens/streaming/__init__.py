"""Structured Streaming jobs over the purchase feed.

Purchases are read with Spark's file stream source.  Each job keeps its
results in a keyed table (``basketlens.sources.keyed_table``): every
micro-batch writes the rows it changed into a folder named by the batch id,
and Spark's checkpoint records which batches are done, so a restart resumes
after the last completed batch and a replayed batch overwrites its own folder
instead of counting twice.
"""
