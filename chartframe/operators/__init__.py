"""DataFrame operators: filters, measures, views, cube, profile, recommender, insights."""
