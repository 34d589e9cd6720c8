"""sources of ledgerline."""
