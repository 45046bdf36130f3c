"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must still be included, so no watermark could bound a state store.
These jobs instead keep their state in Parquet tables alongside their results, and each micro-batch
reads only the part it affects. Results do not depend on arrival order, batching or restarts.
"""
