"""Readers for the raw zone and batch files, and the warehouse sink."""
