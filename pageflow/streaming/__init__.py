"""Structured Streaming versions of the jobs.

Sources are Parquet folders (or files) read as file streams. Every query keeps
its progress in a checkpoint folder, so a restarted query resumes where it
stopped. Results of aggregations are written with ``foreachBatch`` as
segments named by the micro-batch (epoch) id: a micro-batch replayed after a
failure finds its segment already committed and changes nothing, and readers
take the latest value of every key.
"""
