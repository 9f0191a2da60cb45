"""ledgerline: hourly JSON log ingest with keep-the-latest merges, and retail sales reports, on Spark."""
