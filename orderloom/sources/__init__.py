"""Readers and writers for input folders, CSV uploads, versioned tables and exports."""
