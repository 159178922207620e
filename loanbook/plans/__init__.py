"""Multi-section jobs that write their results: report packs, the
reconciliation pack, the template pack, cleaned tables and table loads."""
