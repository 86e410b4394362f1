"""Scoring, prediction and clustering models trained on historical telemetry."""
