"""Readers and writers for archive tables, log folders, exports and incrementally loaded tables."""
