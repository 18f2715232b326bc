"""Structured Streaming versions of the pipeline jobs.

Every stream runs with ``trigger(availableNow=True)`` and a checkpoint: it
processes all input available when started, in as many micro-batches as its
rate limit gives, then stops; a restart resumes after the last committed
micro-batch. Updates that are not plain appends (upserts, recounts) run in
``foreachBatch`` with the same operators as the batch jobs, written so that
a replayed micro-batch leaves the tables as they were.
"""
