"""Read-only audits, statistics and models over the journal, the logs and the registry."""
