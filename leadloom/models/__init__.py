"""Scoring, forecasting and segmentation models trained on the loaded tables."""
