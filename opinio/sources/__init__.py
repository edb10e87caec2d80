"""Scans, stored tables and file sinks."""
