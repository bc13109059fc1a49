"""Landed tables: facts, dictionary, history and raw API responses."""
