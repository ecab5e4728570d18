"""Entity resolution: find contacts that refer to the same person, even without an exact key match."""
