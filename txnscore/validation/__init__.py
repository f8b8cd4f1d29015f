"""Model validation reports for risk review before and after deployment."""
