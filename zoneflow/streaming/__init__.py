"""Structured Streaming versions of the jobs, reading a directory of incoming trip files.

Each job keeps its checkpoint in its output directory and can be stopped and restarted at any point.
No watermarks are used: state is keyed by route or by minute of the week, so it stays bounded, and
late-arriving trips are never dropped.
"""
