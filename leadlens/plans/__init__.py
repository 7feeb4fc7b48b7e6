"""Marketing-funnel analytics on Spark."""
