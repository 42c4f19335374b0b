"""Readers: source tables, landed API responses, extracts and JDBC scans."""
