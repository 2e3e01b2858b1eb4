"""Structured Streaming jobs that consume the update feeds.

Revenue can be restated weeks later, so late updates are always accepted and no watermark could
safely expire state. State is therefore stored in date-partitioned tables, to which each micro-batch
appends only its own changes. Spark replays a batch after a restart, and the writes are idempotent,
which gives exactly-once semantics.

By default, each job processes the available data and returns its table. Rerunning it with the same
``output_dir`` resumes from the checkpoint. Given a trigger interval such as ``"5 minutes"``, it
keeps running instead.
"""
