"""Structured Streaming versions of the jobs.

Every stream keeps its progress in a checkpoint folder, so a restarted query resumes from the
last committed micro-batch. Sinks are either Spark's file sink (exactly-once appends) or a
``foreachBatch`` upsert whose result does not change when a batch is replayed.
"""
