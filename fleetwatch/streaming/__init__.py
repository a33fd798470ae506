"""Structured Streaming jobs over the metric topics.

Landing jobs append decoded messages to per-family tables; continuous jobs
keep alert windows, deduplicated streams, counts, joins and per-server state
current as messages arrive.  Every job keeps its progress in a checkpoint
folder, and every write of a micro-batch goes to a folder named after the
batch id and replaces it, so a replayed batch after a restart rewrites the
same rows instead of adding them again (exactly once).
"""
