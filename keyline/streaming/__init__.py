"""Restartable Structured Streaming jobs over the keyed logs.

Every job reads its log(s) as a file stream, keeps progress and state in a
checkpoint folder, and writes each micro-batch with ``foreachBatch`` into a
folder named by the batch id.  A micro-batch replayed after a failure
overwrites its own folder, so outputs hold every result exactly once however
often the job stops and resumes.
"""
