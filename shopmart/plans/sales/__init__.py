"""Sales reports: cubes, KPIs, trends over time and shipping."""
