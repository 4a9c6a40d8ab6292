"""Product reports: catalogue dimension, pricing, sales rankings and market basket analysis."""
