"""Ingestion jobs for the auction log, vendor CSV files and the delivery database."""
