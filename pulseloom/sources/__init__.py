"""Readers for landed tables, message topics, recording files and stored models."""
