"""Data I/O: table layouts, CSV dialects, incoming files and managed tables."""
