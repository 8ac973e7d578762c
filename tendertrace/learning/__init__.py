"""Forecasting and clustering models trained on an event log."""
