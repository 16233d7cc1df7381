"""Statistical models fitted with Spark to listener feedback, atlas data and observations."""
