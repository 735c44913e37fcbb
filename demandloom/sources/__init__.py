"""Readers for input tables and storage for output tables, documents and models."""
