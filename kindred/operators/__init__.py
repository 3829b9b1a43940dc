"""DataFrame operators: encoding, pair distances, dispersion and similarity."""
