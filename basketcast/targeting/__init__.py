"""Offer and audience selection, household segmentation, and performance evaluation."""
