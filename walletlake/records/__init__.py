"""Business rules for transforming feed rows into records and merging them into the stores."""
