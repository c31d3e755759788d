"""Readers and writers for landing files, bronze directories and stored tables."""
