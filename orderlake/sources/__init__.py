"""Readers and writers for the raw zone, partitioned tables, the catalog, bookmarks and exports."""
