"""Storage I/O for delivered files, lake tables, the catalog, manifests and the serving database."""
