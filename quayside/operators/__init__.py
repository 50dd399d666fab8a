"""DataFrame-to-DataFrame operators: ingestion checks, staging cleanup and audits,
tracks and port calls, warehouse maintenance and KPIs."""
