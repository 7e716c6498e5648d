"""Sources: archived view lines, the live topic, ZIP and market tables."""
