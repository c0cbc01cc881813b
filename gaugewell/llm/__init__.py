"""Text preprocessing for language model training: filtering, deduplication, tokenisation, packing and archiving."""
