"""Batch operators over bars, features, predictions and run logs."""
