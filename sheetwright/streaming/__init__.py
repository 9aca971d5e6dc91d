"""Structured Streaming jobs with exactly-once semantics across restarts.

No job uses a watermark, because worksheets can arrive months late and must still be processed.
"""
