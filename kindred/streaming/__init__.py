"""Keeping label counts current as observations keep arriving.

- ``category_counts``: Structured Streaming jobs over a folder of arriving
  observation files (per-entity label counts, label frequencies, hourly
  counts behind an event-time watermark).
- ``incremental``: merging ingested batches into a stored count table
  without double counting a batch that is merged again.
"""
