"""Readers for raw feeds and exports, and writers for tables, reports and logs."""
