"""Data sources and sinks: delivered files, stored tables and scratch space."""
