"""DataFrame-to-DataFrame operators: enrichment, offer expansion, reports, quality checks and analytics."""
