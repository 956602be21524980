"""Structured Streaming forms of the jobs.

Sources are landed-topic folders (or Kafka topics) read from the earliest data; every job writes
through ``foreachBatch`` into a sink folder where each micro-batch owns one sub-folder named by its
batch id, overwritten on retry, so a restart from the checkpoint neither loses nor doubles rows.
Event time carries a 5-second watermark. With micro-batches spanning at most a minute of arrivals
(the normal case for a trigger of a few seconds), a row is dropped as late exactly when its event
time is far behind rows that arrived over a minute earlier.
"""
