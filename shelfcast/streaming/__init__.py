"""Structured Streaming jobs for incoming sale lines and export files.

Each module provides a function that builds a ``DataStreamWriter`` from a stream, usable with any
trigger, and a job that replays the stored lines through it.
"""
