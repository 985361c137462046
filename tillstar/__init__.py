"""tillstar: a PySpark warehouse loader for retail sales feeds.

Raw point-of-sale CSV feeds are cleaned by composable row rules with a per-row
error log, loaded incrementally into a star schema (surrogate keys, type-2
product prices, order headers and lines, a batch audit trail) and served as
analytical views, in batch or through Structured Streaming.
"""

__version__ = "0.1.0"
