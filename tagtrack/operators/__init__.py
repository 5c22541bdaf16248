"""Relational operators of the attempt pipeline."""
