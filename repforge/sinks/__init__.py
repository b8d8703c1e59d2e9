"""Warehouse and database sinks."""
