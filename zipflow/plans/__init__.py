"""Scheduled jobs: refresh one period, rebuild everything, backfill a range."""
