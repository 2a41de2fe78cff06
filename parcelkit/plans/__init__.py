"""Plans of parcelkit."""
