"""Validity, completeness, timeliness and freshness checks for the bars, the feed and the lake."""
