"""End-to-end batch runs that chain the audit operators."""
