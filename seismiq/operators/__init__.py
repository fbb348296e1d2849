"""DataFrame → DataFrame operators over the event catalog."""
