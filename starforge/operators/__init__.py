"""Reusable DataFrame operators: keys, lookups, table contracts, sinks, graphs, runs."""
