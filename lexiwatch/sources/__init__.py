"""Readers and writers: service tables, corpora, container logs, model tables."""
