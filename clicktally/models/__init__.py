"""Models for click scoring, business model suggestions, publisher segmentation and forecasting."""
