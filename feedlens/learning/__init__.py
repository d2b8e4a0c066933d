"""Models trained on subscriptions and stars, saved as plain tables with evaluation metrics."""
