"""Reading the raw extracts and partner files, and storing warehouse tables."""
