"""Preparing large text corpora for training language models."""
