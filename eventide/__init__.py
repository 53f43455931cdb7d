"""Event metrics on Spark.

Turns a topic of JSON ad events into windowed per-user metrics (silver), a
per-user rollup (gold) and a report, as DataFrame and Structured Streaming
operators that work on tables and streams alike.
"""

__version__ = "0.1.0"
