"""Results maintained incrementally with Structured Streaming.

Corrections can arrive months late and must still be applied, so no stream uses a watermark. State is stored in
RocksDB, and each micro-batch writes only the rows it changed. Each ``live_*`` function accepts streaming DataFrames
from any source; each ``stream_*`` job runs one on a file source, processes all available data and returns the
stored result.
"""
