"""Structured Streaming jobs that update tables as files arrive.

Late-arriving months are normal in this data, so there are no watermarks and no rows are dropped as late.
Every micro-batch write is idempotent, which turns Spark's at-least-once processing into exactly-once
results. Tables under `live/` are versioned, and a stream started with `keep_versions` deletes the older
versions that it wrote.
"""
