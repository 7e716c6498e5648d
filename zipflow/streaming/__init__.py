"""Structured Streaming: live counts, keyed live views, archiving and quarantine."""
