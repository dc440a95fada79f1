"""Structured Streaming jobs that keep results current as trace rows arrive.

Every job reads a table folder as a file stream, keeps its running state in Spark's
checkpointed state store, and writes each micro-batch with ``foreachBatch`` into its own
``batch=<id>/attempt=<uuid>`` folder. A restarted query replays an unfinished batch with
the same id and the same input; the sink skips a batch that already has a committed
attempt, and readers take exactly one committed attempt per batch, so every row is
counted once however often the job stops. Readers resolve the newest value of each key
from the batch folders.
"""
