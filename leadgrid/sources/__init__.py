"""Readers and writers for input tables, the file archive, persisted tables and exports."""
