"""DataFrame-to-DataFrame operators: cleaning, hotspots, areas, models, maps."""
