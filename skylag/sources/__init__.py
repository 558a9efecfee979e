"""Readers with declared schemas: stored tables, snapshot payloads, scoring requests."""
