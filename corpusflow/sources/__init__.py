"""Readers of input tables and files, and table sinks."""
