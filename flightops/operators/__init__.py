"""DataFrame-to-DataFrame transforms. None of them reads a source or writes a table."""
