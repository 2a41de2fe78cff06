"""Sources of parcelkit."""
