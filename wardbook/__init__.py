"""Transform raw, multi-year hospital quality extracts into a star schema and analyse it with Spark."""

__version__ = "0.1.0"
