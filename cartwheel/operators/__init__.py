"""Transforms, reports, quality rules and drift measures over events."""
