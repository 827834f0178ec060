"""Structured Streaming jobs: upserts of the current chart pages and tag catalog, and
hourly or daily monitors over the chart page log."""
