"""Micro-batch stream runner and the streaming jobs."""
