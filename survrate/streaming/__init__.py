"""Structured Streaming jobs with restartable, exactly-once outputs.

Outputs are written by ``foreachBatch`` into one folder per micro-batch id,
each write a new attempt that is read only once its commit marker exists.  A
replayed batch (after a stop or a lost executor) has the same id and the same
input offsets, so any of its committed attempts holds the same rows; readers
take exactly one per batch.  Nothing is lost, nothing is counted twice, and
nothing is overwritten.
"""
