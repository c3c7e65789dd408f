"""Constraint checks and feed reconciliation for the warehouse and its staged files."""
