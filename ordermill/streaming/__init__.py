"""Structured Streaming outputs, the job that combines them, and utilities to run and replay them."""
