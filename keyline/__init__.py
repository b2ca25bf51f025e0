"""keyline: keyed event processing on Spark.

Batch and Structured Streaming jobs for a tick stream of integer readings and
for JSON order and line-item message logs: strict decoding with quarantine,
event time and out-of-order flags, running totals and per-key accumulators,
feed publishing, and order/item joins.  Every job is a DataFrame plan built
from Spark's built-in operators; see README.md for the list of jobs.
"""

__all__ = ["operators", "sources", "sinks", "functions", "plans", "streaming"]
