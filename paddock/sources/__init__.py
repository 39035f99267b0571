"""Readers and writers: extracts, stored tables, landed feed payloads, documents."""
