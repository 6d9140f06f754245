"""Readers and writers: files, catalog tables, JDBC, keyed wide tables and JSON exports."""
