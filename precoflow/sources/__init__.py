"""Readers for landed inputs: price tables, raw price lines, partial
aggregates, ZIP archives and stored catalog pages."""
