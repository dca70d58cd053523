"""Structured Streaming jobs that update tables incrementally as dumps and change events arrive.

Each ``start_*`` function takes any streaming DataFrame and returns the running query. The matching
``stream_*`` job feeds that query from an input table and returns the final result. No job uses a
watermark, because late data must never be dropped. All jobs resume from the checkpoint in their
``target``.
"""
