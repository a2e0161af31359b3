"""Writers: the ledger table, the status table, the clean log archive."""
