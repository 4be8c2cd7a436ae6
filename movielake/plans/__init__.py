"""Lake tables, reports, checks and analytics, each a DataFrame plan."""
