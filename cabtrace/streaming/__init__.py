"""Structured Streaming jobs for incoming trip records.

Records arrive hours to weeks late and must not be dropped, so no job sets a watermark. Each job
keeps its checkpoint and tables in one directory and can be stopped and restarted at any time.
"""
