"""Readers for the audit's input tables and for folder trees of source files."""

from codetrawl.sources.tables import AuditSources, read_table

__all__ = ["AuditSources", "read_table"]
