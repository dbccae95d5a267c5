"""Training, evaluation and scoring for purchase and response models."""
