"""Readers: stored tables, landed archives, JSON snapshots and the manifest."""
