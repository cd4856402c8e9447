"""Training-data preparation: extraction, filtering, de-duplication, mixing, encoding, sharding."""
