"""Text preprocessing for language-model training: filtering, deduplication, tokenisation and web archives."""
