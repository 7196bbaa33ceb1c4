"""Run logging, crash recovery and audit reports."""
