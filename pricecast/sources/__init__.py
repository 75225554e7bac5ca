"""Readers and writers for the warehouse's input and export files."""
