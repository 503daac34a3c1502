"""The thirty churn reports over the subscriber snapshot."""
