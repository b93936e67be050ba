"""Readers of the roster inputs and writers of the model's datasets."""
