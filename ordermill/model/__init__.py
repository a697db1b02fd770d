"""Definitions shared by all jobs: event schemas, allowed categorical values and table specs."""
