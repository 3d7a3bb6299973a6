"""DataFrame transformations that take their keys and measures as arguments."""
