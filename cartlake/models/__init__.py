"""Statistical and ML models: sketches, segmentation, scoring, forecasting and recommendations."""
