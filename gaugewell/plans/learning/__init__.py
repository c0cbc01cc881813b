"""Model training and inference queries and their SQL equivalents."""
