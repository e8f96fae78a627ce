"""Readers for tables and source files, and writers for job outputs."""
