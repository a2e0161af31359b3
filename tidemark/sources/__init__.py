"""Readers: stored tables, the message log in its start modes, the landed feed."""
