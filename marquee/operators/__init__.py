"""Reusable DataFrame operators, independent of the cinema schema."""
