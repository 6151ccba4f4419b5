"""Continuous versions of the jobs, on Structured Streaming.

Every query checkpoints its progress, so a restart resumes after the last
committed micro-batch.  Sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer that is idempotent per batch (it replaces exactly the
days or batch folder it writes), so a retried batch never duplicates output.
"""
