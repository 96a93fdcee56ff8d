"""Jobs: each reads tables by name from a folder and returns a DataFrame."""
