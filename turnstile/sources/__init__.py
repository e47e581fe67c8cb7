"""Declared schemas of the source tables and their loaders."""
