"""Named jobs: each reads the input tables and returns its result DataFrame."""
