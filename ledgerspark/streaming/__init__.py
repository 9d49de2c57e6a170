"""Structured Streaming versions of the loads.

Each job reads a raw extract as a file stream and keeps a stored result
current with ``foreachBatch`` or a file sink, checkpointed under a folder of
the caller's choosing, so a restart neither loses nor repeats rows.
"""
