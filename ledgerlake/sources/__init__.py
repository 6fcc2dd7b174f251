"""Readers for the feed and the stored tables."""
