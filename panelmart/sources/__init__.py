"""Scans, landed-response flattening, curated CSV loads and staging snapshots."""
