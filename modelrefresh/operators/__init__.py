"""DataFrame operators: snapshots, catalog, planning, status, waves and training."""
