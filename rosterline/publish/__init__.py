"""Outbound feed records and datasets derived from published snapshots."""
