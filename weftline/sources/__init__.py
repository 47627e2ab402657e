"""Readers, writers and storage for job state."""
