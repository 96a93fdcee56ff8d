"""Column-level helpers: validated renames and time conversions."""
