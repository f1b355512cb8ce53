"""Readers for the raw audit inputs and writers for the audit's results."""
