"""Readers and writers: landed delimited files, JSON documents and exports."""
