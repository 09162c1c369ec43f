"""Bid models: features, priors, weights, scores, calibration and the model store."""
