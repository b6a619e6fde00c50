"""Loads and reports as Structured Streaming queries over landing folders.

Drops land as Parquet files in a landing folder, in batch_id order, each
drop whole.  A file-source stream picks up new files; ``foreachBatch``
applies each micro-batch with the same operators as the batch jobs and
commits through the table store.  The store's log records every committed
drop, so when a stopped query restarts from its checkpoint and runs an
unfinished micro-batch again, drops already committed are skipped: nothing
is written twice and no id is handed out twice.
"""
