"""Indicator tables, history merges, refreshes, summaries, quality reports and runnable jobs."""
