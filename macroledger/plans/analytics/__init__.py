"""Economic analyses of the current values: inflation, activity, currencies, peers and forecasts."""
