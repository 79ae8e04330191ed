"""Readers and writers of observation, feed and score tables."""
