"""Readers and writers for partitioned tables, snapshots, text formats and relational databases."""
