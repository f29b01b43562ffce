"""DataFrame transformations. Each operates per station and supports any fleet."""
