"""Structured Streaming jobs that incrementally update stored tables as actions arrive.

Actions can arrive out of order and late data is never dropped, so no job uses a watermark. Every job produces the
same result regardless of micro-batch boundaries or restarts.
"""
