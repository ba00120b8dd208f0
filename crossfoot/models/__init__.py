"""Models trained on the feeds and the anomaly history to prioritise what to investigate."""
