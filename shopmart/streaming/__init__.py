"""Structured Streaming jobs that either process the available files and stop, or keep polling.

Results must not depend on arrival order or duplicate delivery. A watermark would drop rows based
on arrival order, so the jobs keep their state in warehouse tables instead: each micro-batch is
checked against, and merged into, only the affected date partitions. ``live`` uses watermarked
state for low latency, and falls back to its tables for rows older than the watermark.
"""
