"""Data sources and sinks: logs, data lakes, file-based and database tables, and file listings."""
