"""Jobs that build and refresh warehouse tables. All are safe to interrupt and rerun."""
