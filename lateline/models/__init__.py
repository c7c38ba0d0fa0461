"""Training, persistence and scoring for the delay models."""
