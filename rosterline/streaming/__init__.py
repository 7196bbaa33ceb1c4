"""Streaming jobs that update conformed tables and monitors as source files arrive.

Source rows can be late, backdated or duplicated, and none may be lost, so no watermarks are used.
Results are independent of row order and micro-batch boundaries.
"""
