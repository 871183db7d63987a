"""MLlib model fitting, ranking, sweeps and attribution for the two studies."""
