"""DataFrame-to-DataFrame operators: staging, reports, data quality, churn and estimates."""
