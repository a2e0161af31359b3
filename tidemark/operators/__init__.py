"""DataFrame -> DataFrame operators over the log, the ledger and the feed."""
