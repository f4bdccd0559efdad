"""DataFrame -> DataFrame operators over feeds and stored tables."""
