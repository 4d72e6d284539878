"""Product review analytics and sentiment models on Spark."""
