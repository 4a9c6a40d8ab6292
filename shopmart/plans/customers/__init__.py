"""Customer jobs: identity resolution, customer value and retention."""
