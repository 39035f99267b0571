"""Reusable DataFrame operators: latest-row selection, ordinals, keyed inserts, ids."""
