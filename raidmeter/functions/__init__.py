"""Reusable column expressions for combat logs."""
