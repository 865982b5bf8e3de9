"""Data sources and sinks: views, files, stored tables and shared scratch storage."""
