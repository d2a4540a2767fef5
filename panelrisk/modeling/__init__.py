"""Model fitting, validation and scoring with Spark ML boosted trees."""
