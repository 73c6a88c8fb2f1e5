"""Readers and writers for input tables, landing files, stored tables, databases, archives and HTML pages."""
