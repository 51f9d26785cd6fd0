"""Column expressions shared by the ledger jobs (all native Spark)."""
