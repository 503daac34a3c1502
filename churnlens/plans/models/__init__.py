"""Learned models: churn propensity, behavioural segments and refitted risk weights."""
