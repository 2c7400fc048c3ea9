"""Named jobs over a folder of raw tables."""
