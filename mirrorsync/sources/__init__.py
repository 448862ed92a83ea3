"""Readers for the tables and landed files the jobs start from."""

from mirrorsync.sources.tables import TABLES, Tables, read_table

__all__ = ["TABLES", "Tables", "read_table"]
