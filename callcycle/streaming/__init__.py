"""Streaming jobs that keep tables up to date between daily runs.

Extracts are cumulative and arrive days or months late, so no stream sets a watermark: late rows
update the result instead of being dropped. Every write is tagged with its micro-batch ID, so a
stream restarted from its checkpoint writes each row exactly once, and a stream that has lost its
checkpoint fails with an error.
"""
