"""Tests that check the built-in queries on small synthetic inputs against hand-computed results."""
