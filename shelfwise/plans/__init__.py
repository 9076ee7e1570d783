"""Layer models, quality suites, refresh runs and analytics, as DataFrame plans."""
