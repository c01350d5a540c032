"""Structured Streaming jobs that incrementally update study tables as rows arrive.

Rows arrive months after their index dates, so these jobs use no watermark and never drop late
data. Each job checkpoints under its `folder` and resumes from that checkpoint on restart.
"""
