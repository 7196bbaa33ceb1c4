"""Approximate statistics from sketches, for sources too large to shuffle for a quick analysis."""
