"""Readers, parsers and sinks: all code that depends on a file format or folder layout."""
