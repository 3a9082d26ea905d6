"""Topic tables and streams, the zone registry, output tables and the wire format."""
