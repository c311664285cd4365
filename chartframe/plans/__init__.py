"""Whole runs: build a dashboard from a plan, inspect a folder into a draft plan."""
