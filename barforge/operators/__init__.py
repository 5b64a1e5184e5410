"""DataFrame-to-DataFrame operators over many bar series keyed by symbol."""
