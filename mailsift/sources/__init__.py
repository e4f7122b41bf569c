"""Readers and writers for input tables, email directories, versioned outputs and reports."""
