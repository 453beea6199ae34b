"""Structured Streaming versions of the cube, quarantine and fix jobs."""
