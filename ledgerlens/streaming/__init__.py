"""Streaming jobs: billing rows arriving as files, kept totals and once-only alerts."""
