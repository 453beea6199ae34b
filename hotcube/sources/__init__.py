"""Readers of raw trip lines, typed trips, events and stored cubes."""
