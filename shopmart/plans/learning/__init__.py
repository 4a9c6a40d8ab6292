"""Machine learning jobs. To prevent leakage, no model uses data from after its as-of date."""
