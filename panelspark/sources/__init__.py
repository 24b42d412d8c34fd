"""Reads with declared schemas, cleaning of landed tables, and table writes."""
