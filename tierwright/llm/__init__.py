"""Operators for building text corpora that language models are trained on."""
