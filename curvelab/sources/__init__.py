"""Readers, cleaners and writers of the raw sweep tables."""
