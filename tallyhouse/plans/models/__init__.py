"""Models trained on warehouse data: limits, segments, scores and forecasts."""
