"""Readers, writers and table storage backends."""
