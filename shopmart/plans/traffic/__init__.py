"""Batch analyses of the web shop's clickstream events."""
