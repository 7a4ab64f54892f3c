"""Structured Streaming jobs that update tables as input files arrive.

The jobs use no watermarks because late data must never be dropped. State therefore grows with the number
of clients and months; on a cluster, use the RocksDB state store, as ``session.build_session`` does.
"""
