"""Readers and writers: stored tables, seed files, JSON feeds, partitioned batches and JDBC."""
