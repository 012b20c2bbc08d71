"""Writers for reports, audit records, daily snapshots and incrementally loaded tables."""
