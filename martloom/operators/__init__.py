"""Reusable DataFrame operators: upserts, id assignment, metrics, checks and sketches."""
