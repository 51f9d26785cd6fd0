"""Readers and writers for ledger tables, uploads and exports."""
