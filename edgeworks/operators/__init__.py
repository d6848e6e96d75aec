"""DataFrame-to-DataFrame operators; each works on a table and, where noted, on a stream."""
