"""Functions of parcelkit."""
