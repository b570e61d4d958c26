"""Models that segment, score and rank customers."""
