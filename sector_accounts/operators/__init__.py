"""DataFrame operators of the sector accounts: current views, identities and summaries."""
