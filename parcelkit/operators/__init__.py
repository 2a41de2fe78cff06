"""Operators of parcelkit."""
