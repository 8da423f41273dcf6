"""Machine learning models trained on sales history and past questions."""
