"""Models trained on incident counts: zones, territories, case outcomes and forecasts."""
