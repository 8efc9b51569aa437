"""Writers: statement files, the merged ledger and report exports."""
