"""Sales models for segmentation, buyers, returns, demand and forecasting."""
