"""Readers for input tables and export files, and writers for results."""
