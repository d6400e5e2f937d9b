"""Inference, training, persistence and calibration for text-pair classifiers."""
