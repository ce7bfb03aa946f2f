"""Structured Streaming jobs that update tables incrementally.

No job uses an event-time watermark, because orders can arrive months late and must still be counted. Final results are
independent of arrival order, batch boundaries and restarts.
"""
