"""Regression models with distributed training and save/load support."""
