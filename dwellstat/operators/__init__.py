"""Reusable DataFrame operators: sums, repeat removal, ordering."""
