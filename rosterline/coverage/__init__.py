"""Coverage analytics: continuous periods, member months, churn, retention and gaps in care."""
