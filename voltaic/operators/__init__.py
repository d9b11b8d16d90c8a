"""DataFrame operators: staging, marts, reports, analytics, upserts and quality checks."""
