"""Models trained on the shop's tables: segments, recommendations, predictions, forecasts."""
