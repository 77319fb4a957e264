"""Readers for raw line tables and text files, the layouts that type them,
and the writers for reports and staged tables."""
