"""cartwheel: e-commerce clickstream analytics on Spark.

The package lands stream records into an hour-partitioned raw zone, reads
the raw zone and uploaded batch files into typed events, enriches them into
event, session and product tables, loads those into a warehouse, runs the
storefront reports, validates data against declarative rules and measures
drift between event sets.  Every operator is a plain function from
DataFrame to DataFrame built on the public DataFrame and Structured
Streaming APIs.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
