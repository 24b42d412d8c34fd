"""DataFrame-to-DataFrame operators over entity-by-time tables."""
