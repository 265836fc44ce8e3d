"""DataFrame-to-DataFrame operators: cleaning, quality rules, summaries,
reports, profiles and analytics."""
