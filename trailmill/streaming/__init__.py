"""Streaming jobs that incrementally update tables as files and live points arrive.

Loggers can upload days or even years late, and no point may be dropped for being late. These jobs therefore do not
evict state by watermark: it is retained in RocksDB indefinitely, and each micro-batch writes only changed rows.

Each job processes the available input and returns its output table. Rerunning with the same
``target`` resumes from the checkpoint. Set ``every_seconds`` to keep it running on a processing-time trigger.
"""
