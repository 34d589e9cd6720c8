"""functions of ledgerline."""
