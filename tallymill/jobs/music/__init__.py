"""Music play jobs: label reports, backfills, charts and dataset maintenance."""
