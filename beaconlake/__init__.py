"""A Spark lakehouse for device telemetry: ingestion, change data capture, warehouse layers and analytics."""

__version__ = "0.1.0"
