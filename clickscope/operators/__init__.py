"""DataFrame → DataFrame operators over parsed or stored click tables."""
