"""Readers and writers: path routing, landed text files, Parquet, Arrow IPC
folders, object stores, JDBC, and the keyed / append-only tables jobs write."""
