"""Lightweight ML models that impute missing values or provide baselines for reported metrics."""
