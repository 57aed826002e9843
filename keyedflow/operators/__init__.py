"""DataFrame-to-DataFrame operators on keyed records."""
