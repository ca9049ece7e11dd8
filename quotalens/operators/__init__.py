"""DataFrame-to-DataFrame operators of the diagnostic."""
