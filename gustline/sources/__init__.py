"""Data sources and sinks: inputs, stored tables and shared scratch space."""
