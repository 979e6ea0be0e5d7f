"""Tables updated incrementally by Structured Streaming as responses and snapshots arrive.

Rows may arrive out of order, duplicated or weeks late without causing data loss. No watermarks are used as a
result, so state grows with the number of keys. On a cluster, ``build_session`` configures the RocksDB state store.
"""
