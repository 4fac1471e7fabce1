"""Spark-native processing of industrial Sparkplug sensor telemetry.

Relay messages are decoded into flat readings, readings are rolled up per
device into max / mean / min per calendar bucket, rollups are stored
partitioned by granularity and served back as JSON records.  Every step is a
DataFrame transform, so batch and Structured Streaming jobs share one code
path and Catalyst plans the work.
"""

__version__ = "0.1.0"
