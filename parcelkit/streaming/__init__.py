"""Streaming of parcelkit."""
