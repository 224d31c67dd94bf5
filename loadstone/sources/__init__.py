"""Data sources and sinks: file stages, stored tables and shared scratch space."""
