"""The whole churn report set run as one job."""
