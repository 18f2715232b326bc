"""Readers and writers: landing folders, CSV deliveries and stored tables."""
