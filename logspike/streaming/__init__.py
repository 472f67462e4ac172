"""Structured Streaming jobs.

Functions named ``..._job`` return a :class:`logspike.streaming.runner.StreamJob`, which can either
process the available data and stop, or run indefinitely.
"""
