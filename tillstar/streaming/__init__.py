"""Streaming ingestion of sales and incremental updates to downstream tables.

One stream deduplicates the raw feed into the sales table. Every downstream view is a stateful aggregation over
that table's commits, so duplicates are removed in one place, no matter how late they arrive.
"""
