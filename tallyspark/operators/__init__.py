"""DataFrame-to-DataFrame operators of the ledger and its reports."""
