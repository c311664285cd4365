"""Incremental jobs for data that keeps arriving (Structured Streaming).

Each job reads new files of a folder as they arrive, keeps its progress in a
checkpoint folder (so a restart resumes where it stopped) and writes its result
so that replaying a batch after a failure never counts or lists anything twice.
"""
