"""Text preprocessing for language model training: cleaning, deduplication, tokenization and sharding."""
