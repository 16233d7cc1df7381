"""Data I/O: schemas, file formats, persisted tables and the shared scratch directory."""
