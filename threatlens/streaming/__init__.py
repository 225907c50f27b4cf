"""Structured Streaming versions of ingest, features, rollups and detection.

Each stream writes through ``foreachBatch`` into folders keyed by batch id,
overwriting its own folder, so a micro-batch re-run after a failure replaces
rather than duplicates its output; the checkpoint records which batches
committed. Aggregating streams run in update mode and keep, per key, the
value from the latest batch, so no watermark flush is needed to see the
final rows.
"""
