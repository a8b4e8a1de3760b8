"""Reusable DataFrame operators: distributed ranks and exact percentiles,
per-group top-k, and the load-check primitives."""
