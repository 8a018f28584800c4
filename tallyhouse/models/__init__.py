"""Models for forecasting, regression, store segmentation and peer search."""
