"""Orchestration of refresh jobs and their validation, cleanup, write and logging steps."""
