"""Retail sales warehousing and analytics on Apache Spark."""

from tillstar.star import Star

__all__ = ["Star"]
