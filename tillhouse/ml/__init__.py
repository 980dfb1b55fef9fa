"""Machine learning models trained on the shop's data, with their evaluation metrics."""
