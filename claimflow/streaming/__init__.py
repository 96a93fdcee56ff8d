"""Structured Streaming jobs over claim deliveries and landed files.

Every job reads a file stream (new Parquet files in a folder), keeps its
progress and state in a checkpoint folder and writes to a sink that is
exactly-once across restarts: append outputs use the file sink, whose log
commits each micro-batch once; upserts use ``foreachBatch`` with an
idempotent snapshot merge, so a replayed micro-batch changes nothing.
Jobs run with ``trigger(availableNow=True)``: they process what has arrived
and stop, and a later run resumes from the checkpoint.
"""
