"""DataFrame transformations and the upsert that persists their results."""
