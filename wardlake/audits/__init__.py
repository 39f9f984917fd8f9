"""Data quality audits: gate results, rejected rows, duplicates, orphaned keys and run history."""
