"""Readers and writers: landed tables, CSV snapshots, stored tables, remote fetch."""
