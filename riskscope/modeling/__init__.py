"""Model training, search, coefficient tables and attributions on MLlib."""
