"""Reports on users, quotas, antennas, traffic and data quality."""
