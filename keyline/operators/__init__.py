"""Operators that Spark has no single built-in for, composed from built-ins."""

from keyline.operators.joins import interval_join, key_counts, left_join_balanced, rows_without_partner
from keyline.operators.scan import BUCKET, Running, Stretch, bucket_layout, running, with_bucket

__all__ = [
    "BUCKET",
    "Running",
    "Stretch",
    "bucket_layout",
    "interval_join",
    "key_counts",
    "left_join_balanced",
    "rows_without_partner",
    "running",
    "with_bucket",
]
