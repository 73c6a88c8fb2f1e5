"""Ingest landed files into tables: the import log, the archive, the importers and the monthly update."""
