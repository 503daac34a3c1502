"""Data-quality audits, the quality gate and the reason dictionary checks."""
