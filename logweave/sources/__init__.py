"""Readers and writers: raw line tables, tracker hits, web-server requests, JSON lines."""
