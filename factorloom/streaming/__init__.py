"""Streaming jobs that keep tables up to date as files arrive. Late data is never dropped.

Without a watermark, Spark's state store would have to retain every key indefinitely. Streams that
need earlier rows therefore keep them in a partitioned table, and each micro-batch reads only the
affected partitions. All writes are idempotent, so batch sizes, restarts and replays don't change the result.
"""
