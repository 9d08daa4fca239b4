"""Batch jobs that read from a source path, write to an output path, and return their main output."""
