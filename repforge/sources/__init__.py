"""Readers for export folders: file listings, raw lines, delimited files, SQL and JDBC."""
