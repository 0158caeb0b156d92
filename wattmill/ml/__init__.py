"""The energy model: feature engineering, gradient-boosted trees, hyperparameter tuning and persistence."""
