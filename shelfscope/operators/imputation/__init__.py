"""Impute missing categories and brands using cached predictions, hosted models and locally trained models."""
