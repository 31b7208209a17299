"""Structured Streaming jobs that keep stored tables up to date.

Bars can arrive months late and must still be processed, so no job uses a watermark. Without one,
Spark's state store would grow without bound. Each job therefore keeps its state in its own
date-partitioned tables, and a micro-batch reads only the partitions for the dates it contains.
"""
