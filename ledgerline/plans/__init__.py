"""plans of ledgerline."""
