"""Further churn reports: rates by combinations, rankings, risk back-tests."""
