"""Sensor fusion models for activity recognition, and their training. Per-user models are stored as plain tables."""
