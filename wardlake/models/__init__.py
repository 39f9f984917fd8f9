"""Prediction and segmentation. Models train on historical data and are evaluated on later data."""
