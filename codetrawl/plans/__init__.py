"""Multi-step audit plans that write tables: setup, the audit run and merges."""
