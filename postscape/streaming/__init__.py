"""Structured Streaming versions of the per-post stages.

Each stream runs the batch operators on every micro-batch inside
``foreachBatch``. Results and state go to tables partitioned by batch id: a
micro-batch overwrites only its own partition and reads only the partitions of
earlier batches, so a batch replayed after a restart (Spark replays the batch
whose offsets were logged but not committed) writes exactly what it wrote before.
Progress lives in the stream's checkpoint folder; nothing is lost or repeated.
"""
