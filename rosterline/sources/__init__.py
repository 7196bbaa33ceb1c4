"""Read raw extracts and store conformed, published and merged tables."""
