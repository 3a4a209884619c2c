"""Readers and writers: the log table, TSV play files, JSON arrays and stores."""
