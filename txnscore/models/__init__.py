"""Classifiers, hyperparameter tuning, and storage for models and run records."""
