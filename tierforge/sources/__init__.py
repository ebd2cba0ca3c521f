"""Readers and writers: source tables, the CSV export feed, and the layers."""
