"""Stored tables updated incrementally from daily deliveries of the two feeds."""
