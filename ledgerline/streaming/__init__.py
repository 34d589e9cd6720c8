"""streaming of ledgerline."""
