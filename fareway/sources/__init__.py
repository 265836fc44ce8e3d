"""Readers of the trip feed, the landing log and the load bookmark."""
