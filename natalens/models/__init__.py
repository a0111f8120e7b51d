"""Statistical models for fitting and scoring registry data."""
