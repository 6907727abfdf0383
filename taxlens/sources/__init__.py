"""Typed reads of the raw audit tables and versioned stored tables, lineage cuts and CSV exports."""
