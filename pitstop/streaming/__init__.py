"""Structured Streaming jobs for order loads and landed order files.

Every job runs with ``trigger(availableNow=True)``: each run processes what
has arrived since the previous run and stops, and its progress lives in a
checkpoint folder beside the table it writes, so reruns and restarts neither
skip nor repeat input.
"""
