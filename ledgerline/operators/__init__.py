"""operators of ledgerline."""
