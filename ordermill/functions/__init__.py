"""Column functions for timestamps, monetary amounts, wire frames, JSON and CSV."""
