"""Reusable DataFrame operators: derivations, cleaning steps, joins, windows, statistics and ordering."""
