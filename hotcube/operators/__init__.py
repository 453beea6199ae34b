"""DataFrame-to-DataFrame operators of the space-time cube."""
