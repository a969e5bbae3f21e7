"""Structured Streaming forms of the jobs.

Streams read a message topic (Kafka, or a folder of topic-export files),
carry state per key from micro-batch to micro-batch where the result is one
row per input row in arrival order, and write through exactly-once sinks:
the Parquet file sink for appended rows, ``foreachBatch`` with keyed,
idempotent writes for hashes, tables and indexes.  Every query is
checkpointed, so a stopped run restarts where it left off.
"""
