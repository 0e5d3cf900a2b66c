"""Incremental versions of the ledger and its reports over a transaction stream."""
