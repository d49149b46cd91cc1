"""Readers: trip tables and lookups, monthly files, paged API extracts, message logs."""
