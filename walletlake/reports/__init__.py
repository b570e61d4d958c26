"""Read-only marketing reports over the feeds and the stores."""
