"""funnelworks: sales-funnel analytics and batch changes as Spark DataFrame jobs.

Subpackages: ``sources`` (schemas, scans, exports), ``functions`` (column
expressions), ``operators`` (read-side jobs), ``plans`` (change-request
batches and the whole feed) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
