"""Models trained on the bronze table. Each returns its predictions and a holdout evaluation report."""
