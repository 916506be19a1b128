"""Machine learning models for junction stress, hourly counts, ticket validation and anomaly detection."""
