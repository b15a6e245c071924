"""Structured Streaming jobs over the ticket change feed and upload files.

Each job builds a streaming plan from a streaming DataFrame (Parquet files
arriving in a folder), starts it with a checkpoint folder that records
offsets and state, and writes to an output folder.  Restarting with the same
checkpoint resumes where the last committed micro-batch ended.  Sinks are
the Parquet file sink (exactly-once through its commit log) or
``foreachBatch`` writing one folder per epoch with ``overwrite``, so a
replayed epoch replaces its own output instead of adding to it.
"""
