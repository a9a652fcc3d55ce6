"""Streaming jobs that update tables as raw sales files arrive.

Sales can arrive months late and be re-sent at any time, so these jobs use no watermark
and never drop late data.
"""
