"""Writers: JSON-lines exports in bounded batches, versioned collections and keyed tables."""
