"""Statistical models fitted on the star schema."""
