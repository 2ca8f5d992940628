"""Incremental updates to stored marts from the message feeds, avoiding a full rebuild."""
