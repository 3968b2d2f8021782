"""Readers, cleaning steps and writers for the traffic tables."""
