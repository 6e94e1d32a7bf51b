"""Readers and writers: feeds, tables, report folders, the archive and the topic."""
