"""Operators for preparing text corpora: filtering, de-duplication, privacy and tokenisation."""
