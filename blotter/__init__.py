"""Incident report analytics on Apache Spark: batch, streaming and data-quality jobs."""
