"""Structured Streaming jobs on the message feeds.

Messages can arrive weeks late and must not be dropped, so no job uses a watermark. State is
therefore kept in RocksDB or warehouse tables rather than on the heap, and results are independent
of micro-batch boundaries.
"""
