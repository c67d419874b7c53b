"""Readers and writers for input tables, folders of files, published results and persistent tables."""
