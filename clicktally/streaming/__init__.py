"""Structured Streaming jobs that update tables incrementally as event files arrive.

Events can arrive months late and none may be dropped, so a watermark could never evict state from
a state store. The queries are therefore stateless. State lives in time-partitioned tables, from
which each micro-batch reads only what it needs. Batches are idempotent, so replaying one after a
restart does not double-count. A stream's checkpoint and its tables must be kept in sync.
"""
