"""Structured Streaming versions of the ingestion and report jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off: the file source records which files it has read,
stateful aggregations keep their state there, and batch writers overwrite a
folder named by the batch id, so a batch replayed after a failure replaces
its own output instead of adding to it.
"""
