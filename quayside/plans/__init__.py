"""Data movement jobs: schema replication, issue syncs and keyed table syncs."""
