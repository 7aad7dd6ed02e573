"""Readers and writers for the input tables, the raw zone, stored tables and the catalog."""
