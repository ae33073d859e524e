"""Reusable DataFrame operators: tagging, keys, constraints and joins."""
