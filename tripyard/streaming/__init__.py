"""Structured Streaming jobs that update stored tables incrementally.

Trips can arrive years late and must still be counted, so these jobs use no watermark. Without one,
Spark's state store would grow unbounded and keep a hot key on one executor. State is stored in
tables instead, where the cost of a micro-batch is proportional to its size.
"""
