"""Structured Streaming jobs: curated event ingestion and daily metrics.

Each stream reads files with a declared schema, processes micro-batches with
``foreachBatch`` into idempotent sinks (so a replayed batch after a restart
changes nothing), and keeps its progress in a checkpoint folder.
"""
