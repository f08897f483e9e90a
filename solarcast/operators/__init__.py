"""DataFrame -> DataFrame operators; each is lazy and keyed by columns it names."""
