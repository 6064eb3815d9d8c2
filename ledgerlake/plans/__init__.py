"""Jobs that read, compute and write: staging, reports, churn, narrowing and upserts."""
