"""Readers and writers: typed logs, text lines, keyed store, fitted state."""
